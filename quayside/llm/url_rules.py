"""Allowing and blocking URLs by rule lists of any size, in built-in functions only.

Every rule becomes a regular expression and the tokens that a matching URL must contain. It is indexed under
the token that is rarest among the URLs at hand. A URL's own tokens then fetch its few candidate rules by an
equi-join, and only those expressions are run.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import zero_if_null
from quayside.llm.corpus import text_or_empty
from quayside.operators.joins import lookup_join, salted_lookup_join, with_group_totals
from quayside.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Every URL has this token. Rules without a token of their own are indexed under it.
_CATCH_ALL_TOKEN = ""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_tokens(text: Column) -> Column:
    """The different runs of ASCII letters and digits, in lower case."""
    return F.array_distinct(
        F.regexp_extract_all(_ascii_lower(text), F.lit("[a-z0-9]+"), 0)
    )


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _compile_rules(
    rules: DataFrame, rule: Column, is_site: bool, regex: Column, wildcarded: Column
) -> DataFrame:
    """Rules in their common form. A token beside a ``*`` of ``wildcarded`` may be part of a longer one."""
    whole_tokens = _extract_tokens(
        F.regexp_replace(wildcarded, r"[A-Za-z0-9]*\*[A-Za-z0-9]*", "*")
    )
    unknown = F.raise_error(
        F.concat(F.lit(f"the verdict must be {ALLOW} or {BLOCK} in rule "), rule)
    )
    return rules.select(
        rule.alias("rule"),
        F.lit(is_site).alias("is_site"),
        F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))
        .otherwise(unknown)
        .alias("verdict"),
        regex.alias("regex"),
        F.when(F.size(whole_tokens) > 0, whole_tokens)
        .otherwise(F.lit([_CATCH_ALL_TOKEN]))
        .alias("tokens"),
    )


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile rows of ``verdict``, ``host`` and ``path``.

    Such a rule fits its host and all subdomains, if the URL's path starts with the rule's. A null path is
    empty, and a row without a host is no rule.
    """
    host = _ascii_lower(F.col("host"))
    path = text_or_empty("path")
    regex = F.concat(
        F.lit(r"\A(?:[^/?]*\.)?"),
        _escape_regex(host),
        F.lit("(?![^/?])"),
        _escape_regex(path),
    )
    wildcarded = F.concat(host, F.lit("/"), path, F.lit("*"))
    return _compile_rules(
        rules.filter(host != ""), F.concat(host, path), True, regex, wildcarded
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile rows of ``verdict`` and ``pattern``.

    A pattern may match anywhere in host, path and query, whatever the case of A to Z. ``*`` stands for any
    text, and ``^`` for one character that is no ASCII letter or digit, or for the start or the end. A null or
    empty pattern is no rule. One without a token between two separators, such as ``ad*s``, cannot be indexed
    and is tried on every URL.
    """
    pattern = F.col("pattern")
    regex = F.replace(_escape_regex(pattern), F.lit(r"\*"), F.lit(".*"))
    regex = F.concat(
        F.lit("(?is)"), F.replace(regex, F.lit(r"\^"), F.lit(r"(?:[^a-z0-9]|\A|\z)"))
    )
    return _compile_rules(
        rules.filter(pattern != ""),
        pattern,
        False,
        regex,
        F.concat(F.lit("*"), pattern, F.lit("*")),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Each compiled rule under its rarest ``token``: the one in the fewest URLs, then in the fewest rules."""
    identity = [name for name in rules.columns if name != "tokens"]
    options = rules.select(*identity, F.explode("tokens").alias("token")).distinct()
    options = materialize(with_group_totals(options, ["token"], rules=F.count("*")))
    counts = url_tokens.groupBy("token").agg(F.count("*").alias("urls"))
    counts = materialize(
        lookup_join(counts, options.select("token"), "token", "left_semi")
    )
    rarest = F.min(F.struct(zero_if_null("urls"), "rules", "token"))["token"].alias(
        "token"
    )
    return (
        salted_lookup_join(options, counts, "token", "left")
        .groupBy(*identity)
        .agg(rarest)
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Judge the ``url`` of every page by compiled rules, which may be a union of both kinds.

    A site rule beats a pattern. Then the longer rule wins, then the one that blocks, then the later in code
    point order. A URL that no rule fits gets the ``default``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased, and the path
    from there up to ``?`` or ``#``. A null URL, or one without ``://``, has both empty.

    Returns one row per input row, whether ids are null or repeated: ``page_id``, ``url``, ``host``, ``path``,
    ``verdict``, and the deciding site ``rule`` or ``pattern``, else null. Other columns are ignored.
    """
    host, path, query = (
        F.regexp_extract(text_or_empty("url"), _URL_PARTS_PATTERN, part)
        for part in (1, 2, 3)
    )
    page = F.struct("page_id", "url").alias("page")
    addresses = pages.select(
        page, F.concat(_ascii_lower(host), path, query).alias("address")
    )
    url_tokens = addresses.withColumn(
        "token",
        F.explode(F.array_append(_extract_tokens(F.col("address")), _CATCH_ALL_TOKEN)),
    )

    candidates = salted_lookup_join(
        url_tokens, materialize(index_rules(rules, url_tokens)), "token"
    )
    precedence = F.struct(
        "is_site", F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    decided = (
        candidates.filter(F.regexp_like("address", "regex"))
        .groupBy("page")
        .agg(F.max(precedence).alias("best"))
    )

    parsed = pages.select(page, _ascii_lower(host).alias("host"), path.alias("path"))
    return salted_lookup_join(parsed, materialize(decided), "page", "left").select(
        "page.*",
        "host",
        "path",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        F.when(F.col("best.is_site"), F.col("best.rule")).alias("rule"),
        F.when(~F.col("best.is_site"), F.col("best.rule")).alias("pattern"),
    )
