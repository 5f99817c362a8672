"""A fuzzy join that finds all matches within Levenshtein distance 1 without pairwise string comparisons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.operators.ordering import first_per_key
from quayside.sources.scratch import materialize

# Values of the ``edit`` join key. A substitution uses its 1-based character position instead.
_EQUAL = 0
_NAME_IS_LONGER = -1
_NAME_IS_SHORTER = -2


def _edit_join_keys(
    df: DataFrame, edit_if_longer: int, edit_if_shorter: int
) -> DataFrame:
    """Generate (edit, rest) join keys that match each ``key`` exactly once to every string within one edit."""
    key, pos = F.col("key"), F.col("at")
    remainder = F.concat(
        F.substring(key, 1, pos - 1), F.substring(key, pos + 1, F.length(key))
    )
    # Deleting any character in a run of repeats gives the same string, so only the first is deleted.
    is_run_start = (pos == 1) | (
        F.substring(key, pos, 1) != F.substring(key, pos - 1, 1)
    )

    def make_join_key(edit: Column | int, text: Column) -> Column:
        return F.struct(F.lit(edit).alias("edit"), text.alias("rest"))

    join_keys = (
        F.when(
            pos == 0,
            F.array(make_join_key(_EQUAL, key), make_join_key(edit_if_shorter, key)),
        )
        .when(
            is_run_start,
            F.array(
                make_join_key(pos, remainder), make_join_key(edit_if_longer, remainder)
            ),
        )
        .otherwise(F.array(make_join_key(pos, remainder)))
    )
    positions = df.withColumn("at", F.explode(F.sequence(F.lit(0), F.length(key))))
    return positions.select(*df.columns, F.inline(join_keys))


def fuzzy_match_names(keys: DataFrame, names: DataFrame) -> DataFrame:
    """Match distinct ``key`` strings to a table of ``name`` and ``key`` within one insertion, deletion or substitution.

    Returns each matched key with its minimum ``distance``, the number of ``candidates`` at that distance and
    the smallest ``name`` among them. Names are pre-aggregated per join key, so the join does not fan out
    however many names are similar.
    """
    aggs = [F.sum("candidates").alias("candidates"), F.min("name").alias("name")]
    name_variants = _edit_join_keys(
        names, _NAME_IS_LONGER, _NAME_IS_SHORTER
    ).withColumn("candidates", F.lit(1))
    # The index is many times larger than the names table. Materialize it so the join does not underestimate its size.
    index = materialize(name_variants.groupBy("edit", "rest").agg(*aggs))
    matches = lookup_join(
        _edit_join_keys(keys, _NAME_IS_SHORTER, _NAME_IS_LONGER),
        index,
        ["edit", "rest"],
    )
    by_distance = matches.groupBy(
        "key", (F.col("edit") != _EQUAL).cast("int").alias("distance")
    ).agg(*aggs)
    return first_per_key(by_distance, ["key"], ["distance"])
