"""Connected components and the comparison of candidates, as joins and aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemashift.llm.storage import written

# Hubs are compared first while more pairs than this, per entry, are left. Most
# pairs end with a look at two shapes, which costs less than a round of hubs.
FEW_PAIRS = 64
# All nodes of a bucket with no more entries than this are compared at once.
FEW_NODES = 64
# Larger buckets than this are cut into finer ones. Below, looking at the shapes
# of all pairs costs less than the rows that a cut takes.
CUT_NODES = 4096
# Nodes of a bucket that one task compares with all others of it. Only buckets
# that stay large after a cut have more, so all other entries are moved once.
DEALT_NODES = CUT_NODES


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    `links` has two columns of one sortable type, in any order and direction.
    Returns (node, component), without nodes that have no link.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest neighbour it knows. Rounds grow with the logarithm of a
    component's width; links that share buckets are near stars and settle in
    two or three.
    """
    a, b = links.columns
    down = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    down, state = written(down.filter("node != low").distinct(), "links"), None
    while True:
        both = down.unionByName(down.select(F.col("low").alias("node"), F.col("node").alias("low")))
        # Written first, so that Spark can split a node with many neighbours.
        lowest = written(both.groupBy("node").agg(F.least(F.min("low"), "node").alias("lowest")), "lowest")
        larger = both.filter("low > node").join(lowest, "node")
        larger = written(larger.select(F.col("low").alias("node"), F.col("lowest").alias("low")).distinct(), "links")
        lowest = larger.groupBy("node").agg(F.min("low").alias("lowest"))
        smaller = larger.join(lowest, "node").filter("low != lowest")
        down = smaller.select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        down = written(down.unionByName(lowest.withColumnRenamed("lowest", "low")).distinct(), "links")
        before, state = state, down.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before:
            roots = down.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            return down.withColumnRenamed("low", "component").unionByName(roots)


def shared_buckets(entries: DataFrame) -> DataFrame:
    """Entries (bucket, node, ...) of buckets with two nodes or more, without repeats.

    `entries` may repeat a few times. They are moved once, as most buckets hold
    one node and looking them up again would cost as much. `crowded` tells which
    buckets have more than `FEW_NODES` entries, counting repeats.
    """
    bucket = Window.partitionBy("bucket")
    ends = {"_low": F.min("node").over(bucket), "_high": F.max("node").over(bucket), "_n": F.count("*").over(bucket)}
    shared = entries.withColumns(ends).filter("_low < _high").withColumn("crowded", F.col("_n") > FEW_NODES)
    return shared.drop(*ends).distinct()


def pairs_within(entries: DataFrame, fits: Callable[[Column, Column], Column]) -> DataFrame:
    """All pairs (hub, node) of entries (bucket, node, shape) that share a bucket and fit.

    Meant for buckets of few nodes, in which that costs less than to elect hubs.
    """
    one, other = entries.alias("one"), entries.alias("other")
    met = (F.col("one.bucket") == F.col("other.bucket")) & (F.col("one.node") < F.col("other.node"))
    pairs = one.join(other, met & fits(F.col("one.shape"), F.col("other.shape")))
    return pairs.select(F.col("one.node").alias("hub"), F.col("other.node").alias("node")).distinct()


def ranked(entries: DataFrame) -> DataFrame:
    """Entries with a rank, the number of places a node shares in all its buckets.

    The original of many altered copies shares most.
    """
    places = written(entries.groupBy("bucket").agg(F.count("*").alias("places")), "bucket-sizes")
    ranks = entries.join(places, "bucket").groupBy("node").agg(F.sum("places").alias("rank"))
    return written(entries.join(written(ranks, "bucket-ranks"), "node"), "ranked-entries")


def _labelled(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Entries with their node's component, which is the node itself without a link."""
    return entries.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _deals() -> Column:
    """The number of groups that the nodes of an entry's bucket are dealt to."""
    return F.ceil(F.col("places") / DEALT_NODES)


def _dealt(entries: DataFrame) -> DataFrame:
    """Every entry once for each group (`deal`) of its bucket."""
    return entries.withColumn("deal", F.explode(F.sequence(F.lit(0).cast("long"), _deals() - 1)))


def _pairs_apart(entries: DataFrame, fits: Callable[[Column, Column], Column]) -> DataFrame:
    """All pairs (hub, node) that share a bucket but no component, and fit.

    The nodes of a very large bucket are dealt to several groups, each of which
    meets the whole bucket.
    """
    one = entries.select(
        "bucket", F.pmod(F.xxhash64("node"), _deals()).alias("deal"), F.col("node").alias("hub"),
        F.col("shape").alias("hub_shape"), F.col("component").alias("hub_component"),
    )
    pairs = one.join(_dealt(entries), ["bucket", "deal"]).filter("hub < node and hub_component != component")
    return pairs.filter(fits(F.col("shape"), F.col("hub_shape"))).select("hub", "node").distinct()


def linked_components(
    entries: DataFrame,
    fits: Callable[[Column, Column], Column],
    confirmed: Callable[[DataFrame], DataFrame],
    finer: Callable[[DataFrame], DataFrame] | None = None,
    found: DataFrame | None = None,
) -> DataFrame:
    """Components of the nodes that share a bucket and are similar.

    Links (hub, node) that are `found` already count as well.

    `entries` (bucket, node, shape, rank) come from `ranked`. `fits` tells from
    two shapes whether their nodes can be similar, and `confirmed` keeps the
    similar ones of some pairs (hub, node).

    First, all nodes of a bucket are compared with one hub, the node of highest
    rank, and those not connected with it elect the next, as long as that
    halves the pairs left. This joins large groups of copies in few
    comparisons. Then every pair of a bucket that is still in two components is
    compared, so no link within it is missed.

    What is left of buckets with more than `CUT_NODES` nodes goes to `finer`,
    if given. It returns the same entries in smaller buckets, of which any two
    similar nodes of one bucket share one.
    """
    total, electors, before = entries.count(), entries, float("inf")
    while True:
        hub = F.max(F.struct("rank", "node", "shape")).alias("hub")
        hubs = electors.groupBy("bucket").agg(hub).selectExpr("bucket", "hub.node as hub", "hub.shape as hub_shape")
        hubs = written(hubs, "hubs")
        stars = electors.join(hubs, "bucket").filter("hub != node").filter(fits(F.col("shape"), F.col("hub_shape")))
        links = written(confirmed(stars.select("hub", "node").distinct()), "links")
        found = links if found is None else found.unionByName(links)
        components = written(connected_components(found), "components")
        labelled = _labelled(entries, components)
        # Buckets that are not in one component yet.
        parts = labelled.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket")
        parts = parts.agg(F.sum("n").alias("places"), F.sum(F.col("n") * F.col("n")).alias("joined"))
        parts = written(parts.filter("places * places > joined"), "open-buckets")
        left = parts.agg(F.sum(F.expr("places * places - joined") / 2)).first()[0] or 0
        if left <= FEW_PAIRS * total or left > before / 2:
            break
        before = left
        hub_components = _labelled(hubs.select("bucket", F.col("hub").alias("node")), components)
        hub_components = hub_components.select("bucket", F.col("component").alias("hub_component"))
        electors = _labelled(electors, components).join(hub_components, "bucket").filter("component != hub_component")
        electors = written(electors.select("bucket", "node", "shape", "rank"), "electors")
    if not left:
        return components
    apart = labelled.join(parts.select("bucket", "places"), "bucket")
    apart = written(apart.select("bucket", "node", "shape", "component", "places"), "open-entries")
    if finer and parts.filter(F.col("places") > CUT_NODES).head(1):
        cut = finer(apart.filter(F.col("places") > CUT_NODES).drop("places"))
        places = written(cut.groupBy("bucket").agg(F.count("*").alias("places")).filter("places > 1"), "finer-buckets")
        apart = apart.filter(F.col("places") <= CUT_NODES).unionByName(cut.join(places, "bucket"))
    links = written(confirmed(_pairs_apart(apart, fits)), "links")
    return written(connected_components(found.unionByName(links)), "components")
