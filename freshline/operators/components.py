"""Connected components of a large graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshline.sources.workspace import ensure_checkpoint_dir


def _fingerprint(edges: DataFrame) -> tuple:
    """A value that changes when the edge set does; cheap because the edges are already checkpointed."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*edges.columns).cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The smallest node of every node's component.

    `edges` has the columns a and b (any orderable type) and the columns named
    in `scope`; nodes of different scopes are different nodes. Returns scope,
    node and component for every node that has a link to another node.
    Edges with a missing end and links of a node to itself are ignored.

    Each round rewires the graph twice: every node's larger neighbours are
    linked to its smallest neighbour, then its smaller ones are. Long chains
    fold up in a few rounds in whatever order the nodes come, and rounds go on
    until nothing changes, so the result does not depend on a round limit. The
    smallest neighbour comes from an aggregate that combines before the
    shuffle, and a hot node's rows are split by the adaptive skew join.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    keys = list(scope)
    edges = (
        edges.where("a is not null and b is not null and a != b")
        .select(*keys, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct().checkpoint()
    )
    seen = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(*keys, F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy(*keys, "a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(smallest, [*keys, "a"]).select(*keys, F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        smallest = larger.groupBy(*keys, "a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, [*keys, "a"]).where("b != m").select(*keys, F.col("b").alias("a"), F.col("m").alias("b"))
        edges = smaller.unionByName(smallest.withColumnRenamed("m", "b")).distinct().checkpoint()
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    members = edges.select(*keys, F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(edges.select(*keys, F.col("b").alias("node"), F.col("b").alias("component")).distinct())
