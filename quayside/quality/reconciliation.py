"""Reconciliation of the five reports, which describe the same flows at different grains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.aggregates import sum_by
from quayside.operators.columns import cast_decimals_to_double, rename_columns
from quayside.operators.joins import lookup_join
from quayside.operators.reshape import union_all, union_tagged
from quayside.plans.classifications import get_primary_leaves
from quayside.plans.flows import read_code_flows, read_leaf_flows, read_partner_flows
from quayside.plans.reports import MEASURE_RENAMES, clean_rows
from quayside.schemas import AMOUNT_COLUMNS
from quayside.sources.tables import read_input


def reconcile_months(sources: dict[str, DataFrame], baseline_source: str) -> DataFrame:
    """Return each source's monthly totals and their difference from the baseline, for every month in any source."""
    combined_df = union_tagged(
        {name: df.select("month", *AMOUNT_COLUMNS) for name, df in sources.items()},
        "source",
    )
    totals_df = sum_by(combined_df, ["source", "month"], AMOUNT_COLUMNS)
    monthly_df = totals_df.groupBy("month").agg(
        F.map_from_entries(
            F.collect_list(F.struct("source", F.struct(*AMOUNT_COLUMNS)))
        ).alias("totals")
    )
    actual = F.try_element_at("totals", "source")
    expected = F.try_element_at("totals", F.lit(baseline_source))
    return cast_decimals_to_double(
        monthly_df.withColumn("source", F.explode(F.lit(list(sources)))).select(
            "source",
            "month",
            *(actual[name].alias(name) for name in AMOUNT_COLUMNS),
            *(
                (actual[name] - expected[name]).alias(name.replace("_", "_gap_"))
                for name in AMOUNT_COLUMNS
            ),
        )
    )


def dataset_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the monthly totals of the five reports with those of the country report."""

    def read_cleaned_report(table_name: str) -> DataFrame:
        return rename_columns(
            clean_rows(read_input(spark, input_dir, table_name), "period"),
            MEASURE_RENAMES,
        )

    sources = {
        "raw_category": read_leaf_flows(spark, input_dir),
        "raw_country_category": read_partner_flows(spark, input_dir),
        "raw_product": read_cleaned_report("raw_product"),
        "raw_country": read_cleaned_report("raw_country"),
        "raw_hs10": read_code_flows(spark, input_dir),
    }
    return reconcile_months(sources, "raw_country")


def reconcile_leaves(
    leaf_flows_df: DataFrame,
    partner_flows_df: DataFrame,
    code_flows_df: DataFrame,
    concordance: DataFrame,
) -> DataFrame:
    """Return each leaf's monthly exports from three sources, and the range (max - min) of the non-null totals."""
    leaves_df = get_primary_leaves(concordance)
    sources = {
        "category_kusd": leaf_flows_df,
        "country_kusd": partner_flows_df,
        "hs10_kusd": lookup_join(code_flows_df, leaves_df, "hs10"),
    }
    combined_df = union_all(
        df.select("month", "leaf", F.col("export_kusd").alias(name))
        for name, df in sources.items()
    )
    totals_df = combined_df.groupBy("month", "leaf").agg(
        *(F.sum(name).alias(name) for name in sources)
    )
    source_count = F.size(F.array_compact(F.array(*sources)))
    return cast_decimals_to_double(
        totals_df.withColumns(
            {
                "sources": source_count,
                "spread_kusd": F.greatest(*sources) - F.least(*sources),
            }
        )
    )


def leaf_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each leaf's exports in the category report with the sums over its countries and its codes."""
    flow_dfs = (
        reader(spark, input_dir)
        for reader in (read_leaf_flows, read_partner_flows, read_code_flows)
    )
    return reconcile_leaves(*flow_dfs, read_input(spark, input_dir, "concordance"))
