"""The Korean words that the source files use and that published copies carry."""

# Values found in report cells.
EXPORT = "수출"
IMPORT = "수입"
GRAND_TOTAL = "총계"

# Header of each report column, in the column order of the landing table.
REPORT_HEADERS = {
    "period": "기간",
    "country": "국가명",
    "direction": "수출입구분",
    "label": "성질명",
    "weight": "중량",
    "amount": "금액",
    "product_code": "품목코드",
    "product_name": "품목명",
    "export_weight": "수출중량",
    "import_weight": "수입중량",
    "export_count": "수출건수",
    "import_count": "수입건수",
    "export_amount": "수출금액",
    "import_amount": "수입금액",
    "balance": "무역수지",
}

# Header of each column of the classification workbook. Its code column has none.
CONCORDANCE_HEADERS = {
    "hs2_name": "세번2단위품명",
    "hs4_name": "세번4단위품명",
    "hs10_name": "세번10단위품명",
    "cat1_code": "대분류코드",
    "cat2_code": "중분류코드",
    "cat3_code": "소분류코드",
    "cat4_code": "세분류코드",
    "cat5_code": "세세분류코드",
    "cat1_name": "대분류명",
    "cat2_name": "중분류명",
    "cat3_name": "소분류명",
    "cat4_name": "세분류명",
    "cat5_name": "세세분류명",
}

# Label of each fact and classification column in copies published for Korean readers.
DISPLAY_LABELS = {
    "month": "날짜",
    "country": "국가",
    "cat1": "대분류",
    "cat2": "중분류",
    "cat3": "소분류",
    "cat4": "세분류",
    "cat5": "세세분류",
    "description": "설명",
    "export_ton": "수출중량 (ton)",
    "import_ton": "수입중량 (ton)",
    "export_count": "수출건수 (건)",
    "import_count": "수입건수 (건)",
    "export_kusd": "수출금액 (천$)",
    "import_kusd": "수입금액 (천$)",
    "volume_kusd": "무역규모 (천$)",
    "balance_kusd": "무역수지 (천$)",
    "export_musd": "수출금액 (백만$)",
    "import_musd": "수입금액 (백만$)",
    "volume_musd": "무역규모 (백만$)",
    "balance_musd": "무역수지 (백만$)",
    "export_100musd": "수출금액 (억$)",
    "import_100musd": "수입금액 (억$)",
    "volume_100musd": "무역규모 (억$)",
    "balance_100musd": "무역수지 (억$)",
    "export_per_ton": "수출ton당 (천$/ton)",
    "import_per_ton": "수입ton당 (천$/ton)",
    "export_per_case": "수출 건당 (천$/건)",
    "import_per_case": "수입 건당 (천$/건)",
    **{
        f"cat{level}_name": CONCORDANCE_HEADERS[f"cat{level}_name"]
        for level in range(1, 6)
    },
    **{f"hs{digits}": f"HS코드_{digits}자리" for digits in (2, 4, 6, 10)},
    **{f"hs{digits}_name": f"세번{digits}단위품명" for digits in (2, 4, 6, 10)},
    "examples": "예시",
    "hs6_list": "HS코드_6자리",
    "examples_full": "예시_전체",
    "hs6_name_en": "세번6단위품명(영문)",
    "effective_from": "적용개시일자",
    "grc_code": "GRC Code",
    "istans_code": "ISTANS Code",
    "ksic_code": "10차 KSIC",
}

# Name of the sheet under which each classification table is published.
CLASSIFICATION_SHEETS = {
    "category_short": "신성질별_short",
    "category_long": "신성질별_long",
    "hs_bridge": "신성질_HS코드품목연계",
    "industry_ksic": "istans_ksic",
    "hs_industry_map": "mapping",
    "hs6_names_from_pages": "HS코드품목_6자리",
}

# What follows a direction's name in the headers of a table spread by direction.
DIRECTION_SUFFIXES = {"weight": "중량 (ton)", "amount": "금액 (천$)"}

# Tag of each fact table in the combined table.
CATEGORY_DATASET = "신성질별 수출입"
PRODUCT_DATASET = "품목별 수출입"
COUNTRY_DATASET = "국가별전체"

# Name under which one direction of a category extract is filed.
EXTRACT_DATASET = "신성질별 {direction}실적_{year}"

# Id of the result table on a saved HS lookup page.
LOOKUP_TABLE_ID = "TRS0107001Q_table"
