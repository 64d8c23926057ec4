"""Links between similar sets that share a bucket, found without comparing all pairs of it.

Entries (bucket, node, size, most) place sets in buckets. `most` bounds how many
shingles the set can have in common with another one of the bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemashift.llm.components import connected_components
from schemashift.llm.similarity import similar_pairs
from schemashift.llm.storage import written

# Buckets with more entries than this are cut into finer ones before all pairs
# of sets in different components are compared.
CROWDED = 32


def _can_match(share: Fraction) -> Column:
    """Whether two entries of a bucket can be similar: enough of both may be common."""
    common = F.least("most", "hub_most") * (share.numerator + share.denominator)
    return common >= (F.col("size") + F.col("hub_size")) * share.numerator


def in_company(entries: DataFrame, bucket: str, needed: str = "true") -> DataFrame:
    """Entries of buckets that have two or more, `needed` ones among them."""
    shared = entries.groupBy(bucket).agg(F.count("*").alias("n"), F.max(F.expr(needed)).alias("needed"))
    # Written first, so that Spark can split a large bucket in the join.
    shared = written(shared.filter("n > 1 and needed").select(bucket), "shared-buckets")
    return written(entries.join(shared, bucket), "shared-entries")


def _stars(entries: DataFrame, share: Fraction) -> tuple[DataFrame, DataFrame]:
    """Each bucket's hub, the set with fewest shingles of its own, and its pairs with the others."""
    lost = F.struct((~F.col("scans")).alias("small"), (F.col("size") - F.col("most")).alias("lost"), "node", "size", "most")
    hubs = entries.groupBy("bucket").agg(F.min(lost).alias("hub"))
    hubs = hubs.select("bucket", F.col("hub.node").alias("hub"), F.col("hub.size").alias("hub_size"), F.col("hub.most").alias("hub_most"))
    hubs = written(hubs, "hubs")
    stars = entries.join(hubs, "bucket").filter("hub != node").filter(_can_match(share))
    return hubs, stars.select("hub", "node").distinct()


def _labelled(entries: DataFrame, hubs: DataFrame, components: DataFrame) -> DataFrame:
    """Entries with their component, whether the hub is in another one, and how many their bucket has.

    Buckets that are in one component are left out.
    """
    labelled = entries.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    home = hubs.join(components, F.col("hub") == F.col("node"), "left").select("bucket", F.coalesce("component", "hub").alias("home"))
    labelled = labelled.join(home, "bucket").withColumn("away", F.col("component") != F.col("home")).drop("home")
    labelled = written(labelled, "labelled-entries")
    apart = labelled.groupBy("bucket").agg(F.count("*").alias("n"), F.max("away").alias("apart")).filter("apart")
    # Written first, so that Spark can split a large bucket in the join.
    return labelled.join(written(apart.select("bucket", "n"), "buckets-apart"), "bucket")


def _others(labelled: DataFrame, share: Fraction) -> DataFrame:
    """Pairs of a bucket that can be similar and are in different components.

    Which sizes can match is settled before any two sets meet, so a bucket of
    many sets that are not quite similar costs no more than its rows.
    """
    shape = ["size", "most", "scans", "away"]
    labelled = labelled.select("bucket", "node", "component", *shape)
    shapes = written(labelled.select("bucket", *shape).distinct(), "shapes")
    hub_shape = [f"hub_{name}" for name in shape]
    matches = shapes.join(shapes.toDF("bucket", *hub_shape), "bucket")
    matches = written(matches.filter("hub_away and (scans or hub_scans)").filter(_can_match(share)), "matching-shapes")
    hub_side = labelled.toDF("bucket", "hub", "hub_component", *hub_shape)
    pairs = matches.join(hub_side, ["bucket", *hub_shape]).join(labelled, ["bucket", *shape])
    return pairs.filter("component != hub_component and (hub < node or not away)").select("hub", "node").distinct()


def similar_in_buckets(
    entries: DataFrame, sets: DataFrame, share: Fraction, finer: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Links (hub, node) that connect all sets of a bucket that overlap by `share`.

    All sets of a bucket are compared with its hub first, which connects large
    groups of copies in few comparisons. Then those pairs follow that are in
    different components and that their sizes allow to be similar, so no two
    similar sets of a bucket stay apart.

    Only pairs in which one entry has `scans` are compared. `sets` has the
    columns id and shingles.

    In a large bucket, many sets may be almost similar to all others. If given,
    `finer` takes the sets of such buckets and returns entries in other ones,
    of which any two similar sets share one. These are searched instead.
    """
    hubs, stars = _stars(entries, share)
    links = written(similar_pairs(stars, sets, share), "links")
    labelled = _labelled(entries, hubs, connected_components(links))
    if finer:
        crowd = written(labelled.filter(F.col("n") > CROWDED).select(F.col("node").alias("id")).distinct(), "crowd")
        labelled = labelled.filter(F.col("n") <= CROWDED)
        if not crowd.isEmpty():
            crowd = written(sets.join(crowd, "id", "left_semi"), "crowded-sets")
            links = links.unionByName(similar_in_buckets(finer(crowd), crowd, share))
    return links.unionByName(similar_pairs(_others(labelled, share), sets, share))
