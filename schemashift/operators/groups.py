"""Groups of rows that belong together, directly or through others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one sortable type, in any order and
    direction. Returns (node, component), without nodes that have no link.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest neighbour it knows, so even a long chain takes few rounds. Rounds
    are frozen with reliable checkpoints.
    """
    a, b = links.columns
    down = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node != low").distinct().checkpoint()
    state = None
    while True:
        both = down.unionByName(down.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), "node").alias("lowest"))
        larger = both.where("low > node").join(lowest, "node")
        larger = larger.select(F.col("low").alias("node"), F.col("lowest").alias("low")).distinct().checkpoint()
        lowest = larger.groupBy("node").agg(F.min("low").alias("lowest"))
        smaller = larger.join(lowest, "node").where("low != lowest").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        down = smaller.unionByName(lowest.withColumnRenamed("lowest", "low")).distinct().checkpoint()
        before, state = state, down.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before:
            roots = down.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            return down.withColumnRenamed("low", "component").unionByName(roots)


def group_by_shared_values(rows: DataFrame, key: str, values: Sequence[str], out_col: str) -> DataFrame:
    """Add ``out_col``: the smallest ``key`` of all rows that share a value,
    directly or through others. Each column is a kind of its own; NULL is
    shared with nobody. Keys must be unique.

    Holders of a value are linked to the smallest of them, so a value that
    very many rows share gives no more links than rows.
    """
    kinds = F.explode(F.array(*[F.struct(F.lit(v).alias("kind"), F.col(v).alias("value")) for v in values]))
    held = rows.select(F.col(key).alias("_key"), kinds.alias("_v")).select("_key", "_v.*").where(F.col("value").isNotNull())
    first = held.groupBy("kind", "value").agg(F.min("_key").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    links = held.join(first, ["kind", "value"]).select("_key", "_first")
    groups = connected_components(links)
    return rows.join(groups, F.col(key) == F.col("node"), "left").withColumn(out_col, F.coalesce("component", key)).drop("node", "component")
