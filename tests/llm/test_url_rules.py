import random
import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quayside.llm import jobs
from quayside.llm.url_rules import (
    index_rules,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.llm.corpora import row_counts, pages, read_sample_rows, table

RESULT_COLUMNS = ("page_id", "host", "path", "rule", "verdict", "pattern")


def compile_rules(spark, site_rules, pattern_rules=()):
    site_rules = compile_site_rules(
        table(spark, "verdict string, host string, path string", site_rules)
    )
    return site_rules.union(
        compile_pattern_rules(
            table(spark, "verdict string, pattern string", pattern_rules)
        )
    )


def reference_rule_match(page_id, url, site_rules, pattern_rules):
    host, path, query = re.match(
        r"([^/?#]*)([^?#]*)([^#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matches = [((False, 0), None, "allow", None)]
    for verdict, domain, prefix in site_rules:
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix):
            matches.append(
                (
                    (True, len(domain + prefix), verdict, domain + prefix),
                    domain + prefix,
                    verdict,
                    None,
                )
            )
    for verdict, pattern in pattern_rules:
        regex = "".join(
            {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\Z)"}.get(char, re.escape(char))
            for char in pattern
        )
        if re.search(regex, host + path + query, re.I | re.S | re.A):
            matches.append(
                ((False, len(pattern), verdict, pattern), None, verdict, pattern)
            )
    return page_id, host, path, *max(matches, key=lambda match: match[0])[1:]


def test_job_matches_brute_force(spark, odd_corpus, no_python):
    rows = read_sample_rows(odd_corpus, "pages", "page_id", "url")
    expected = Counter(
        reference_rule_match(*row, jobs.SITE_RULES, jobs.PATTERN_RULES) for row in rows
    )
    assert row_counts(jobs.url_verdicts(spark, odd_corpus), *RESULT_COLUMNS) == expected


def test_handles_edge_case_urls(spark):
    # The URLs are synthetic test data.
    cases = {
        "https://WWW.Example.ORG/en/12?x=1#top": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/EN/12": ("example.org", "/EN/12", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org": ("example.org", "", None, "allow"),
        "https://example.org?next=/es/": ("example.org", "", None, "allow"),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://example.net/to/http://example.com/de/": (
            "example.net",
            "/to/http://example.com/de/",
            None,
            "allow",
        ),
        "://É\n.COM/de/"
        + "x" * 200_000: ("É\n.com", "/de/" + "x" * 200_000, "com/de/", "block"),
        "http://example.net/Login": ("example.net", "/Login", None, "block"),
        "http://example.net/loginov": ("example.net", "/loginov", None, "allow"),
        "http://example.org/login": ("example.org", "/login", "org/", "allow"),
        **dict.fromkeys(["example.com/de/", "", None], ("", "", None, "allow")),
    }
    rows = [(page_id, url) for url in cases for page_id in (1, 1, None)]
    result_df = apply_url_rules(
        pages(spark, rows), compile_rules(spark, jobs.SITE_RULES, jobs.PATTERN_RULES)
    )
    assert row_counts(result_df, *RESULT_COLUMNS[:5]) == Counter(
        (page_id, *cases[url]) for page_id, url in rows
    )


def test_indexed_lookup_matches_brute_force_on_random_rules(spark, no_broadcasts):
    rng = random.Random(1)

    def random_string(alphabet, max_length):
        return "".join(
            rng.choices(alphabet, k=rng.randint(max_length // 2, max_length))
        )

    verdicts = ["allow", "block"]
    site_rules = [
        (
            rng.choice(verdicts),
            random_string("ab.", 4),
            rng.choice(["", "/" + random_string("abB/$", 3)]),
        )
        for _ in range(40)
    ]
    pattern_rules = [
        (rng.choice(verdicts), random_string("aabB.//?*^\\é", 8)) for _ in range(150)
    ]
    rows = [
        (
            n,
            f"http://{'hot' if n % 3 else random_string('aAb.', 5)}/{random_string('aabB//.?$\\é', 12)}",
        )
        for n in range(900)
    ]
    rules_df = compile_rules(
        spark,
        [*site_rules, *site_rules[:5], ("block", None, "/")],
        [*pattern_rules, ("block", None), ("block", "")],
    )
    expected = Counter(
        reference_rule_match(*row, site_rules, pattern_rules) for row in rows
    )
    assert (
        row_counts(apply_url_rules(pages(spark, rows), rules_df), *RESULT_COLUMNS)
        == expected
    )
    assert (
        len({row[3] for row in expected}) > 5 and len({row[5] for row in expected}) > 20
    )


def test_heavily_duplicated_page_is_spread_across_partitions(spark, no_broadcasts):
    page_id = F.when(F.col("id") % 3 > 0, F.col("id")).alias("page_id")
    pages_df = spark.range(0, 3000, 1, 16).select(
        page_id, F.lit("http://example.com/de/").alias("url")
    )
    output_rows = (
        apply_url_rules(pages_df, compile_rules(spark, jobs.SITE_RULES))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row.verdict for row in output_rows) == {"block": 3000}
    assert (
        max(Counter(row.task for row in output_rows if row.page_id is None).values())
        < 600
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = table(
        spark, "token string", zip(["org"] * 5 + ["example"] * 9 + ["en"] * 2)
    )
    index_df = index_rules(
        compile_rules(spark, [("block", "example.org", "/en/1")], [("block", "ad*s")]),
        tokens_df,
    )
    assert set(row_counts(index_df, "rule", "token")) == {
        ("example.org/en/1", "en"),
        ("ad*s", ""),
    }


def test_rejects_unknown_verdict(spark):
    with pytest.raises(PySparkException, match="in rule org/"):
        compile_rules(spark, [("deny", "org", "/")]).collect()


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        pages(spark, []), compile_rules(spark, jobs.SITE_RULES)
    ).isEmpty()
    unmatched_df = apply_url_rules(
        pages(spark, [(1, "http://example.org/")]),
        compile_rules(spark, []),
        default="block",
    )
    assert unmatched_df.first().verdict == "block"
