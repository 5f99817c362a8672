"""Generators for small input tables covering the edge cases that the schemas allow.

All data is synthetic, including the deliberately corrupted cells, pages and files.
Values are drawn from small pools, so key collisions, offsetting amounts and ties are frequent.
"""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from unicodedata import normalize

from quayside.schemas import CONCORDANCE_CELLS, REPORT_CELLS
from quayside.vocabulary import CONCORDANCE_HEADERS, LOOKUP_TABLE_ID, REPORT_HEADERS
from tests.files import PREAMBLE, build_csv, build_xlsx

PERIODS = [
    f"{year}.{month:02}"
    for year in (2015, 2017, 2018, 2019, 2020)
    for month in range(1, 13)
]
LEAVES = ["쌀", "Rice", "rice", "ore (raw)", 'a, "b"', "", "\U00020bb7", "～", "010121"]
CODES = [
    "0101210000",
    "0101210001",
    "0101290000",
    "0102100000",
    "8501100000",
    "8501200000",
    "101210000",
    "0101",
    "8",
    "",
]
NAMES = [
    "기타",
    "horse",
    "말 기타",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "\\N",
    "",
    None,
]
INDUSTRIES = ["11", "112", "1123", "11234", "12", "1201", "1", ""]

_COMMON_VALUES = {
    "period": PERIODS,
    "country": ["가", "가 ", "Bel", "bel", "\U00020bb7", "～", "Rice"],
    "direction": ["수출", "수입"],
    "label": [f"({leaf})" for leaf in LEAVES],
    "product_code": [*CODES, "9999999999"],
    "product_name": NAMES,
    "figure": ["0", "1", "2", "5", "-5", "40", "1,200", "1200", " 7 ", "300"],
}
_RARE_VALUES = {
    "period": [
        "총계",
        "총계",
        None,
        None,
        "",
        "2020.1",
        "2019",
        "2020.13",
        "2020.10\n",
        " 2020.10",
        "２０２０.10",
    ],
    "country": [None, ""],
    "direction": [None, "재수출", "re.`x`", "RE.`X`", "수출 ", ""],
    "label": [
        *(None, "(", "head", "(1) head", "head(x)", "(쌀) "),
        *(
            "( 쌀\N{IDEOGRAPHIC SPACE})",
            "(\tRice )",
            "(Ric)",
            "(Riice)",
            "(R ICE)",
            normalize("NFD", "(쌀)"),
        ),
    ],
    "product_code": [None],
    "product_name": [None],
    "figure": [
        *(None, None, "", " ", ",", "0.5", "1.25", "-0", ", 3", "987,654,321,098.765"),
        *(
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
            "٣",
            "1" * 16,
        ),
    ],
}


def _random_cell(rng: random.Random, column: str) -> str | None:
    kind = column if column in _COMMON_VALUES else "figure"
    return rng.choice(
        _RARE_VALUES[kind]
        if rng.random() < (0.06 if kind == "figure" else 0.15)
        else _COMMON_VALUES[kind]
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2019, 12, 31, 23, 30) + timedelta(
        days=rng.choice([-400, 0, 0, 1, 70, 500]), hours=rng.choice([0, 1])
    )


def _add_duplicates_and_ids(
    rng: random.Random, rows: Sequence[dict], id_column: str = "src_order"
) -> list[dict]:
    """Duplicate some rows, then assign every row a unique ID unrelated to its physical order."""
    rows = [*rows, *rng.choices(rows, k=len(rows) // 6)]
    return [
        {**row, id_column: row_id}
        for row, row_id in zip(rows, rng.sample(range(-50_000, 50_000), len(rows)))
    ]


def _random_report_rows(rng: random.Random, kind: str, size: int) -> list[dict]:
    rows = _add_duplicates_and_ids(
        rng,
        [
            {name: _random_cell(rng, name) for name in REPORT_CELLS[kind]}
            for _ in range(size)
        ],
    )
    batch_ids = rng.choices([-3, 2, 7, 40], [30, 60, 1, 0.5], k=len(rows))
    return [
        {
            **row,
            "file_id": rng.randrange(6),
            "saved_at": _random_timestamp(rng),
            "batch_id": b,
        }
        for row, b in zip(rows, batch_ids)
    ]


def _random_concordance_row(rng: random.Random) -> dict:
    row = {name: rng.choice(["A"] * 8 + ["B", "B", None]) for name in CONCORDANCE_CELLS}
    leaf = rng.choice([*(name for name in LEAVES if name != "～"), None])
    return {
        **row,
        "hs10": rng.choice([*CODES, None]),
        "hs10_name": rng.choice(NAMES),
        "cat5_name": leaf,
    }


def _random_name_record(rng: random.Random) -> list[str | None]:
    dates = [
        "2012-01-01",
        "2018-03-01",
        "2018-03-02",
        "2018-03-31",
        "2019-02-30",
        "2018.1.1",
        "0000-01-01",
        "",
        None,
    ]
    return [
        rng.choice([*CODES, None]),
        rng.choice(["말", "소", "", None]),
        rng.choice(["a", "", None]),
        rng.choice(dates),
    ]


def _random_page(rng: random.Random) -> dict:
    cells = []
    for _ in range(4):
        code, *rest = _random_name_record(rng)
        cells += ["1", (code or "")[:6], *rest]
    templates = ["{}", "{}", "\n <b>{}</b>&nbsp;", "{}&#32;", "{}&amp;lt;&#xB7;"]
    body = "".join(
        f'<td class="l">{rng.choice(templates).format(cell or "")}</td>'
        for cell in cells[: rng.randrange(21)]
    )
    result_table = f'<table class="x" id="{LOOKUP_TABLE_ID}"><tbody><tr>{body}</tr></tbody><tfoot><td>n</td></tfoot></table>'
    menu_table = "<table><tbody><tr><td>menu</td><td>item</td></tr></tbody></table>"
    page = rng.choices(
        [menu_table + result_table + menu_table, menu_table, None], [8, 1, 1]
    )[0]
    return {
        "hs4": rng.choice(["0101", "8501", "8", "7777", None]),
        "saved_at": _random_timestamp(rng),
        "html": page,
    }


def _random_files(rng: random.Random) -> list[dict]:
    files = []
    for kind, columns in REPORT_CELLS.items():
        for stem in (
            "실적 (1)",
            "_a+b %41",
            "../up:one",
            ".hidden",
            "[x]{y}*",
            "긴" * 120,
        ):
            column_order = rng.sample([*columns, None], len(columns) + 1) + ["period"]
            body = [
                [_random_cell(rng, name or "figure") for name in column_order]
                for _ in range(rng.choice([0, 25, 25]))
            ]
            grid = [
                *PREAMBLE,
                [REPORT_HEADERS.get(name) for name in column_order],
                *body[:5],
                [],
                *body,
            ]
            files.append(
                (
                    kind,
                    f"{stem}.csv",
                    build_csv(grid, rng.choice(["\n", "\r\n"]), rng.random() < 0.5),
                )
            )
            files.append((kind, f"{stem}.xlsx", build_xlsx(grid, rng.random() < 0.5)))
        valid_csv, valid_xlsx = files[-2][2], files[-1][2]
        invalid_files = {
            "empty.csv": b"",
            "empty.xlsx": b"",
            "cut.xlsx": valid_xlsx[:300],
            "cut.csv": valid_csv + b'"open',
        }
        invalid_files |= {
            "bytes.csv": valid_csv + b"\xec",
            "page.csv": b"<html>later</html>",
            "short.csv": build_csv(PREAMBLE + [["기간"]]),
        }
        invalid_files |= {"a.csv.tmp": valid_csv, "upper.CSV": valid_csv}
        files += [(kind, name, content) for name, content in invalid_files.items()]
    for name in ("b.xlsx", "a:b.xlsx", "a_a.xlsx", "b.xlsx"):
        column_order = rng.sample(list(CONCORDANCE_HEADERS), len(CONCORDANCE_HEADERS))
        rows = [_random_concordance_row(rng) for _ in range(8)]
        grid = [
            ["title"],
            [
                "대분류명",
                None,
                *map(CONCORDANCE_HEADERS.get, column_order),
                "세세분류명",
            ],
            ["outside only"],
        ]
        grid += [
            ["n", row["hs10"], *map(row.get, column_order), "note"] for row in rows
        ]
        files.append(("concordance", name, build_xlsx(grid, rng.random() < 0.5)))
    files += [
        (
            "concordance",
            "bare.xlsx",
            build_xlsx([["title"], [None, None, "대분류명"], [None, "01"]]),
        )
    ]
    files += [("concordance", "empty.xlsx", b""), ("elsewhere", "a.csv", files[0][2])]
    file_ids = rng.sample(range(-100, 900), len(files))
    return [
        {
            "file_id": file_id,
            "folder": folder,
            "file_name": name,
            "saved_at": _random_timestamp(rng),
            "content": content,
        }
        for file_id, (folder, name, content) in zip(file_ids, files)
    ]


def generate_edge_case_tables(seed: int, size: int = 1500) -> dict[str, list[dict]]:
    """Generate all twelve input tables, with about ``size`` rows in each report."""
    rng = random.Random(seed)

    def random_code_list(tokens: Sequence[str]) -> str | None:
        return (
            " ".join(rng.choices(tokens, k=rng.randrange(4)))
            if rng.random() < 0.85
            else None
        )

    def random_prefix(length: int) -> str | None:
        return rng.choice([*(code[:length] for code in CODES), None])

    industry_rows = [
        {
            "grc_code": rng.choice(["G1", "G2", None]),
            "industry_name": rng.choice(NAMES),
            "istans_codes": random_code_list(INDUSTRIES),
            "ksic_codes": random_code_list(["A", "B", "C", "", "unmapped"]),
        }
        for _ in range(16)
    ]
    bounds = [*PERIODS[::5], "0", "0", None, "2019.1"]
    requests = [
        {
            "hs_code": random_prefix(rng.choice([4, 5, 6])),
            "start_period": rng.choice(bounds),
            "end_period": rng.choice(bounds),
        }
        for _ in range(18)
    ]
    fields = ("hs6_name", "hs6_name_en", "effective_from")
    return {
        **{
            f"raw_{kind}": _random_report_rows(rng, kind, size) for kind in REPORT_CELLS
        },
        "report_files": _random_files(rng),
        "concordance": _add_duplicates_and_ids(
            rng, [_random_concordance_row(rng) for _ in range(24)]
        ),
        "hs6_pages": _add_duplicates_and_ids(
            rng, [_random_page(rng) for _ in range(12)], "page_id"
        ),
        "hs6_names": [
            {"hs6": random_prefix(6), **dict(zip(fields, _random_name_record(rng)[1:]))}
            for _ in range(18)
        ],
        "industry_source": _add_duplicates_and_ids(rng, industry_rows),
        "industry_hs": [
            {"hsc": random_prefix(6), "isc5": rng.choice([*INDUSTRIES, "12019", None])}
            for _ in range(24)
        ],
        "hs_watchlist": _add_duplicates_and_ids(rng, requests, "request_id"),
    }
