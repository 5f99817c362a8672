"""Parse and evaluate SPDX licence expressions using the shunting-yard algorithm."""

import re
from typing import NamedTuple

from quayside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# How much each licence family restricts reuse, from 0 (unrestricted) to 1 (no known permission).
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "cc0": 0.0,
    "unlicense": 0.0,
    "mit": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "zlib": 0.1,
    "apache": 0.1,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.4,
    "cc-by-sa": 0.5,
    "gfdl": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nd": 0.8,
    "cc-by-nc": 0.8,
    "cc-by-nc-sa": 0.8,
    "cc-by-nc-nd": 0.9,
    "proprietary": 1.0,
}
UNKNOWN = "unknown"
MALFORMED = "malformed-expression"

# Exceptions that permit linking, so a strong copyleft licence is scored as weak copyleft.
_LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linux-syscall-note",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[a-z0-9]+(?:[-.:][a-z0-9]+)*\+?|\S")


class LicenseTerms(NamedTuple):
    """An evaluated expression: its licence families and the restriction score of its most permissive option."""

    labels: frozenset[str]
    restriction: float


def family(identifier: str) -> str:
    """Return the licence family of an identifier such as ``cc-by-nc-4.0``, by longest prefix match."""
    normalized = identifier.removesuffix("+") + "-"
    return max(
        (name for name in RESTRICTION_SCORES if normalized.startswith(f"{name}-")),
        key=len,
        default=UNKNOWN,
    )


def get_family_terms(label: str) -> LicenseTerms:
    """Return the terms of a licence family. Unknown families are treated as fully restricted."""
    return LicenseTerms(frozenset([label]), RESTRICTION_SCORES.get(label, 1.0))


def _parse_to_postfix(text: str) -> tuple[list[str], int]:
    """Parse the expression at the start of ``text``, and return its postfix tokens and end offset."""
    output = []
    operator_stack = []
    depth = 0
    end = 0
    expects_operand = True
    for match in _TOKEN_PATTERN.finditer(text):
        token = match[0]
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif (
            expects_operand
            and token[0].isascii()
            and token[0].isalnum()
            and token not in _PRECEDENCE
        ):
            output.append(token)
            expects_operand = False
        elif not expects_operand and (token in _PRECEDENCE or (token == ")" and depth)):
            while operator_stack and _PRECEDENCE.get(
                operator_stack[-1], -1
            ) >= _PRECEDENCE.get(token, 0):
                output.append(operator_stack.pop())
            if expects_operand := token != ")":
                operator_stack.append(token)
            else:
                operator_stack.pop()
                depth -= 1
        else:
            break
        end = match.end()
    if expects_operand or depth:
        raise ValueError("an operand or a closing parenthesis is missing")
    return output + operator_stack[::-1], end


def _resolve_operand(operand: str | LicenseTerms) -> LicenseTerms:
    return get_family_terms(family(operand)) if isinstance(operand, str) else operand


def _apply_operator(
    operator: str, left: str | LicenseTerms, right: str | LicenseTerms
) -> LicenseTerms:
    if operator == "with":
        if not (isinstance(left, str) and isinstance(right, str)):
            raise ValueError("WITH must stand between a licence and an exception")
        max_restriction = (
            RESTRICTION_SCORES["lgpl"] if right.startswith(_LINKING_EXCEPTIONS) else 1.0
        )
        return LicenseTerms(
            _resolve_operand(left).labels,
            min(_resolve_operand(left).restriction, max_restriction),
        )
    left = _resolve_operand(left)
    right = _resolve_operand(right)
    return LicenseTerms(
        left.labels | right.labels,
        (min if operator == "or" else max)(left.restriction, right.restriction),
    )


def evaluate_expression(text: str) -> tuple[LicenseTerms, int]:
    """Evaluate the lowercase expression at the start of ``text``, and return its terms and end offset.

    Operator precedence from highest to lowest is ``with``, ``and``, ``or``. ``or`` takes the minimum restriction
    of its operands, and ``and`` takes the maximum. Trailing text after a complete expression, such as a comment
    terminator, is ignored. Raises ``ValueError`` if there is no complete expression.
    """
    tokens, end = _parse_to_postfix(text)
    operands: list[str | LicenseTerms] = []
    for token in tokens:
        if token in _PRECEDENCE:
            operands[-2:] = [_apply_operator(token, *operands[-2:])]
        else:
            operands.append(token)
    return _resolve_operand(operands[0]), end
