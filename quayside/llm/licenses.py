"""Detect licence names, notices and SPDX tags in documents in a single pass, without a shuffle.

One Aho-Corasick automaton matches all phrases and the ``SPDX-License-Identifier`` tag at once. The
expression following a tag is then parsed from the original, unnormalized text.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quayside.llm.corpus import utf8_bytes
from quayside.llm.license_expressions import (
    MALFORMED,
    LicenseTerms,
    evaluate_expression,
    get_family_terms,
)
from quayside.llm.words import CASEFOLD_BYTE_MAP
from quayside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Names of the three most common software licences, mapped to their labels.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Spelling variants of Creative Commons licence conditions, mapped to their label suffixes.
_CC_COMMERCIAL_SUFFIXES = {
    "": "",
    " nc": "-nc",
    " noncommercial": "-nc",
    " non commercial": "-nc",
}
_CC_DERIVATIVE_SUFFIXES = {
    "": "",
    **dict.fromkeys([" sa", " sharealike", " share alike"], "-sa"),
    **dict.fromkeys(
        [
            " nd",
            " noderivatives",
            " noderivs",
            " no derivatives",
            " no derivative works",
        ],
        "-nd",
    ),
}

# Additional licence names and boilerplate notices, mapped to their labels.
NOTICE_PHRASES = {
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache licence": "apache",
    "general public licence": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "isc license": "isc",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "cc0": "cc0",
    "creativecommons org publicdomain zero": "cc0",
    **{
        prefix
        + commercial
        + derivative: "cc-by"
        + _CC_COMMERCIAL_SUFFIXES[commercial]
        + _CC_DERIVATIVE_SUFFIXES[derivative]
        for prefix in (
            "cc by",
            "creative commons attribution",
            "creativecommons org licenses by",
        )
        for commercial in _CC_COMMERCIAL_SUFFIXES
        for derivative in _CC_DERIVATIVE_SUFFIXES
    },
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}

SPDX_TAG = "spdx license identifier"

_FINDING_SCHEMA = "phrase: string, start: bigint, stop: bigint, labels: array<string>, restriction: double"
_SCAN_SCHEMA = f"n_words bigint, findings array<struct<{_FINDING_SCHEMA}>>, labels array<string>, restriction double"
_TAG_VALUE_PATTERN = re.compile(
    rb"[ \t:=\"']*((?:(?!spdx.license.identifier)[^\r\n])*)", re.IGNORECASE
)


class Finding(NamedTuple):
    """A matched phrase or SPDX tag, with its word span and licence terms."""

    phrase: str
    start: int
    stop: int
    labels: list[str]
    restriction: float


def _build_automaton(phrases: Mapping[str, str]) -> ahocorasick.Automaton:
    """Build the automaton, padding each phrase with spaces so that it only matches whole words."""
    automaton = ahocorasick.Automaton()
    for phrase, label in {**phrases, SPDX_TAG: MALFORMED}.items():
        if words := phrase.encode().translate(CASEFOLD_BYTE_MAP).split():
            automaton.add_word(
                b" ".join([b"", *words, b""]).decode("latin-1"),
                (phrase, len(words), get_family_terms(label)),
            )
    automaton.make_automaton()
    return automaton


def _parse_spdx_tag(text: bytes, tag_end: int) -> tuple[LicenseTerms, int]:
    """Parse the expression following an SPDX tag and return its licence terms and word count."""
    line = _TAG_VALUE_PATTERN.match(text, tag_end)[1].lower()
    try:
        terms, end = evaluate_expression(line.decode("latin-1"))
    except ValueError:
        return get_family_terms(MALFORMED), 0
    return terms, len(line[:end].translate(CASEFOLD_BYTE_MAP).split())


def _scan_text(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    casefolded = text.translate(CASEFOLD_BYTE_MAP)
    words = casefolded.split()
    padded_text = b" ".join([b"", *words, b""]).decode("latin-1")
    findings, word_ends, prev_end, stop = [], [], 0, 0
    for end, (phrase, phrase_words, terms) in automaton.iter(padded_text):
        prev_end, stop, expression_words = (
            end,
            stop + padded_text.count(" ", prev_end, end),
            0,
        )
        if phrase == SPDX_TAG:
            word_ends = word_ends or [
                word.end() for word in re.finditer(rb"[^ ]+", casefolded)
            ]
            terms, expression_words = _parse_spdx_tag(text, word_ends[stop - 1])
        findings.append(
            Finding(
                phrase,
                stop - phrase_words,
                stop + expression_words,
                sorted(terms.labels),
                terms.restriction,
            )
        )

    findings.sort(key=lambda finding: (finding.start, -finding.stop))
    restriction, max_stop = 0.0, 0
    for finding in findings:
        if finding.stop > max_stop:
            restriction = max(restriction, finding.restriction)
            max_stop = finding.stop
    return (
        len(words),
        findings,
        sorted({label for finding in findings for label in finding.labels}),
        restriction,
    )


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] | None = None, column: str = "license"
) -> DataFrame:
    """Add a struct column with the licences each text mentions and how strongly they restrict reuse.

    ``phrases`` maps phrases to labels and defaults to ``BASE_PHRASES | NOTICE_PHRASES``. Text is tokenized
    on non-alphanumeric ASCII characters, and A to Z are lower-cased. The struct contains:

    - ``n_words``: the word count;
    - ``findings``: every occurrence of a phrase or tag, with its span of word offsets;
    - ``labels``: the sorted, distinct labels of all findings;
    - ``restriction``: the highest restriction (0 to 1) of any finding not nested in a longer one.
      A tag takes the restriction of its expression, or 1 if the expression is malformed.

    Texts that are null, empty or mention no licence have no findings and a restriction of 0. Each row is
    scanned independently and in full, and other columns pass through.
    """
    phrases = dict(BASE_PHRASES | NOTICE_PHRASES if phrases is None else phrases)
    scan_type = to_arrow_type(StructType.fromDDL(_SCAN_SCHEMA))

    @F.arrow_udf(_SCAN_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(phrases)
        for texts in batches:
            yield pa.array(
                [_scan_text(text.as_py(), automaton) for text in texts], scan_type
            )

    return docs.withColumn(column, scan(utf8_bytes()))
