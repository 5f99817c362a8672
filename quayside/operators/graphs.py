"""Connected components of a graph given as a table of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import shuffle_lookup_join, with_group_totals
from quayside.sources.scratch import materialize, release_materialized


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directed_edges = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in (("high", "low"), ("low", "high"))
    )
    return edges.select(F.inline(F.array(*directed_edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy(F.col("node").alias("low"))
        .agg(F.min("other").alias("smallest"))
    )
    return (
        shuffle_lookup_join(edges, min_neighbours, "low")
        .select("high", F.least("low", "smallest").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_totals(edges, ["high"], smallest=F.min("low"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges_with_min.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("smallest"))
    )
    return degrees.filter(
        (F.col("degree") > 1) & (F.col("smallest") < F.col("node"))
    ).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge table with the smallest node of its ``component``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Long paths shrink geometrically, the edge count never grows, and
    neighbourhoods are aggregated without building adjacency lists. Self-loops are ignored.
    """
    canonical_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    star_edges = materialize(
        canonical_edges.filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(star_edges):
        previous_edges = star_edges
        large_star_edges = materialize(_large_star(star_edges))
        star_edges = materialize(_small_star(large_star_edges))
        release_materialized(previous_edges, large_star_edges)
    roots = star_edges.select(
        F.col("low").alias("node"), F.col("low").alias("component")
    ).distinct()
    return star_edges.toDF("node", "component").unionByName(roots)
