"""Test column expressions against hand-computed values. The corrupted cells and pages are synthetic test data."""

import itertools
import sys
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from quayside.functions import codes, markup, months, numbers, text


def evaluate(spark, function, values):
    return [
        row[0]
        for row in spark.createDataFrame([(v,) for v in values], "v string")
        .select(function("v"))
        .collect()
    ]


def assert_cases(spark, function, cases):
    assert evaluate(spark, function, cases) == list(cases.values())


def test_parse_number_preserves_precision(spark):
    max_value = "999,999,999,999,999.999"
    cases = {
        "-1,234.5": Decimal("-1234.5"),
        " 7 ": 7,
        "007": 7,
        max_value: Decimal(max_value.replace(",", "")),
    }
    assert_cases(
        spark, numbers.parse_number, {**cases, "": None, " , ": None, None: None}
    )


def test_only_unparseable_numbers_are_flagged(spark):
    invalid = [
        "-",
        "NaN",
        "1e3",
        "+1",
        "12*",
        "1.",
        ".5",
        "1.2345",
        "5\n",
        "\t5",
        "1 000",
        "٣",
        "1" * 16,
    ]
    assert_cases(
        spark,
        numbers.is_bad_number,
        {**dict.fromkeys(invalid, True), "": False, None: False, "0.5": False},
    )
    assert_cases(spark, numbers.parse_number, dict.fromkeys(invalid))


def test_parse_number_matches_reference_parser_on_short_strings(spark):
    def parse_expected(cell):
        cleaned = cell.replace(",", "").strip(" ")
        integer, point, fraction = cleaned.removeprefix("-").partition(".")
        return (
            Decimal(cleaned)
            if integer.isdigit()
            and (not point or fraction.isdigit() and len(fraction) <= 3)
            else None
        )

    cells = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product("7,. -", repeat=length)
    ]
    assert_cases(
        spark, numbers.parse_number, {cell: parse_expected(cell) for cell in cells}
    )


def test_integer_parsing_rejects_fractional_part(spark):
    assert_cases(
        spark,
        lambda v: numbers.parse_number(v, whole=True),
        {"1,200": 1200, "3.0": None},
    )


def test_strict_parsing_error_includes_invalid_value(spark):
    with pytest.raises(SparkRuntimeException, match="unreadable figure: abc"):
        evaluate(spark, lambda v: numbers.parse_number(v, strict=True), ["1", "abc"])


@given(st.lists(st.tuples(*[st.integers(0, 10**34)] * 2), min_size=20, max_size=40))
def test_products_beyond_38_digits_are_exact(spark, pairs):
    pairs = [*pairs, (10**34 - 1, 10**34 - 1), (10**18, 10**18 - 1)]
    df = spark.createDataFrame(
        [[Decimal(f"{n}e-3") for n in pair] for pair in pairs],
        "a decimal(38,3), b decimal(38,3)",
    )
    product_limbs = [
        map(int, row[0]) for row in df.select(numbers.exact_product("a", "b")).collect()
    ]
    assert [tuple(limbs) for limbs in product_limbs] == [
        (a * b // 10**36, *divmod(a * b % 10**36, 10**18)) for a, b in pairs
    ]


def test_deterministic_sum_is_independent_of_row_order(spark):
    df = spark.range(5000).select(F.sin("id").alias("x"))
    sums = {
        df.repartition(n).agg(numbers.deterministic_sum("x")).first()[0]
        for n in (1, 3, 17)
    }
    assert len(sums) == 1
    assert sums.pop() == pytest.approx(df.agg(F.sum("x")).first()[0], abs=1e-9)


def test_period_parsing_formatting_and_arithmetic(spark):
    invalid = [
        "2020.1",
        "2019",
        "2020.13",
        "2020.00",
        "2020-10",
        "2020.10\n",
        " 2020.10",
        "총계",
        "",
    ]
    assert_cases(
        spark,
        months.parse_month,
        {"2020.10": date(2020, 10, 1), None: None, **dict.fromkeys(invalid)},
    )
    assert_cases(
        spark,
        months.is_bad_period,
        {"2020.10": False, None: False, **dict.fromkeys(invalid, True)},
    )
    assert_cases(
        spark,
        lambda v: months.month_label(months.parse_month(v)),
        {"2020.03": "2020-03"},
    )
    assert_cases(
        spark,
        lambda v: months.month_label_ko(months.parse_month(v)),
        {"2020.03": "2020년03월"},
    )
    next_month_cases = {"2019.12": date(2020, 1, 1), "2020.01": date(2020, 2, 1)}
    assert_cases(
        spark,
        lambda v: months.month_from_index(
            months.month_index(months.parse_month(v)) + 1
        ),
        next_month_cases,
    )


def test_parse_period_validates_format():
    assert months.parse_period("2019.01") == date(2019, 1, 1)
    with pytest.raises(ValueError, match="yyyy.MM"):
        months.parse_period("2019-01")


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = ["2019-02-29", "2020-2-1", "2020-02-01 ", "20200201", "0000-01-01"]
    assert_cases(
        spark,
        months.parse_date,
        {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(invalid)},
    )


def test_code_functions_preserve_leading_zeros_and_empty_tokens(spark):
    assert_cases(
        spark,
        lambda v: codes.code_prefix(v, 4),
        {"0101210000": "0101", "01": "01", None: None},
    )
    assert_cases(spark, codes.code_level, {"0101": 4, "": 0})
    assert_cases(
        spark,
        codes.split_codes,
        {"11  12 ": ["11", "", "12", ""], "": [""], None: None},
    )


def test_whitespace_constant_matches_unicode_whitespace():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITESPACE)
        == set(filter(str.isspace, map(chr, range(sys.maxunicode)))) - separators
    )


def test_detects_and_unwraps_leaf_labels(spark):
    assert_cases(
        spark,
        text.is_leaf_label,
        {
            "(a)": True,
            "()": True,
            "(1) a": False,
            "a(b)": False,
            "(a) ": False,
            None: False,
        },
    )
    assert_cases(
        spark,
        text.unwrap_label,
        {"( Rice (raw)\t)": "Rice (raw)", "(\N{IDEOGRAPHIC SPACE}쌀)": "쌀", "( )": ""},
    )


def test_text_formatting_and_normalization(spark):
    assert_cases(
        spark,
        text.tidy_examples,
        {"기타, a, 기타, b 기타, c, 기타": "기타, a, b c, 기타 등", None: None},
    )
    assert_cases(
        spark,
        lambda v: text.format_name_with_code(v, F.lit("01")),
        {"horse": "horse(01)", None: None},
    )
    assert_cases(
        spark, lambda v: text.fill_null(v, F.lit("x")), {"a": "a", "": "", None: "x"}
    )
    assert_cases(
        spark,
        text.spelling_key,
        {"Cafe\N{COMBINING ACUTE ACCENT} \tAu": "caféau", None: None},
    )


def test_extract_table_cells_handles_malformed_html(spark):
    cases = {
        '<table id="t"><tbody><tr><td> <b>a</b>&nbsp;\n b </td><td></td></tr></tbody></table>': [
            "a b",
            "",
        ],
        '<table id="t"><td>&lt;b&gt; &amp;amp; &#xAC00;&eacute; 1 < 2</td></table>': [
            "<b> &amp; 가é 1 < 2"
        ],
        "<TABLE class=x ID='t'><TR><TD>a<TD title='>'>b<TR><TD>c</TABLE><td>after": [
            "a",
            "b",
            "c",
        ],
        "<table id=t><thead><tr><td>h<tbody><tr><th>h<td>a<tfoot><tr><td>f</table>": [
            "a"
        ],
        '<table id="t"><td>a<table><td>x<table><td>y</table></table>b</td><td>c</td></table>': [
            "ab",
            "c",
        ],
        '<!-- <table id="t"><td>x --><script>"<table id=t><td>y"</script><table id="t"><td>a': [
            "a"
        ],
        '<table data-id="t"><td>x</table><table id="t2"><td>y</table><table id=t-1><td>z</table>': [],
        "<p>try again later</p>": [],
        None: [],
    }
    assert_cases(spark, lambda v: markup.extract_table_cells(v, "t"), cases)


def test_extract_table_cells_does_not_truncate_large_pages(spark):
    page = (
        "<li>menu</li>" * 50_000
        + '<table id="t">'
        + "<tr><td><i>x</i></td></tr>" * 20_000
        + f"<td>{'y' * 10**6}"
    )
    assert evaluate(spark, lambda v: markup.extract_table_cells(v, "t"), [page]) == [
        ["x"] * 20_000 + ["y" * 10**6]
    ]
