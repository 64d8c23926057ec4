"""Documents with nearly the same n-grams: an exact join of shingle sets by overlap.

Two sets that share `threshold` of their shingles also share some of their
rarest ones. So each set is represented by its rarest shingles, as many as it
can lack in a similar set and `SUBSET` more, and two sets can be similar only
if these have `SUBSET` in common.

Small sets list all subsets of that size, which few dissimilar sets share. The
number of subsets grows fast with a set's size, so large sets scan the lists of
sets that hold one of their shingles instead. The boundary between the two is
where both together cost least.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemashift.llm.buckets import in_company, similar_in_buckets
from schemashift.llm.components import connected_components
from schemashift.llm.similarity import shingle_table
from schemashift.llm.storage import written

# Shingles that a small set's subsets hold.
SUBSET = 2
# One in so many shingles tells whether most of a set occur nowhere else.
SAMPLED = 4


def _spare(size: str, share: Fraction) -> Column:
    """How many shingles of a set a similar one may lack."""
    return F.expr(f"{size} - ({size} * {share.numerator} + {share.denominator - 1}) div {share.denominator}")


def _candidates(rows: DataFrame, share: Fraction) -> DataFrame:
    """One id per different set, without sets that none can be similar to.

    A sample of each set's shingles is enough to see that too many of them are
    in no other set.
    """
    sampled = rows.select("set_a", F.explode("shingles").alias("shingle"))
    holders = sampled.groupBy("shingle").agg(F.min("set_a").alias("set_a"), F.max("set_a").alias("last"))
    alone = holders.filter("set_a = last").groupBy("set_a").agg(F.count("*").alias("n_alone"))
    nodes = rows.filter("n_shingles > 0 and id is not null").groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("node"))
    nodes = written(nodes, "different-sets")
    return nodes.join(alone, "set_a", "left").withColumn(
        "similar", F.coalesce("n_alone", F.lit(0)) <= _spare("n_shingles", share)
    )


def _rarest(sets: DataFrame, share: Fraction) -> DataFrame:
    """The rarest shingles of each set that other sets have too.

    Returns (node, size, shingle, place), where place is the shingle's in the
    set from the rarest on.
    """
    shingles = sets.select(F.col("id").alias("node"), F.col("n_shingles").alias("size"), F.explode("shingles").alias("shingle"))
    holders = shingles.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    # Written first, so that Spark can split a very frequent shingle in the join.
    shared = shingles.join(written(holders, "shared-shingles"), "shingle")
    one = Window.partitionBy("node", "size")
    # Shingles that no other set has come first.
    place = F.row_number().over(one.orderBy("holders", "shingle")) + F.col("size") - F.count("*").over(one)
    placed = shared.withColumn("place", place).filter(F.col("place") <= _spare("size", share) + SUBSET)
    return written(placed.select("node", "size", "shingle", "place"), "rarest-shingles")


def _boundary(listed: DataFrame) -> int:
    """How many rare shingles a set may have to list its subsets.

    The fewest rows are written where the subsets of all smaller sets and the
    lists that hold a larger one are shortest together. One row per number of
    shingles is compared, however many sets there are.
    """
    subsets = listed.select("node", "size", "rare").distinct().groupBy("rare").agg(F.sum(F.expr("rare * (rare - 1) div 2")).alias("rows"))
    lists = listed.groupBy("shingle").agg(F.max("rare").alias("rare"), F.count("*").alias("length"))
    lists = lists.groupBy("rare").agg(F.sum("length").alias("length"))
    upto = Window.orderBy("rare")
    beyond = upto.rowsBetween(1, Window.unboundedFollowing)
    cost = F.coalesce(F.sum("rows").over(upto), F.lit(0)) + F.coalesce(F.sum("length").over(beyond), F.lit(0))
    best = subsets.join(lists, "rare", "full").select("rare", cost.alias("cost")).orderBy("cost", "rare").first()
    return best.rare if best else 0


def _buckets(rarest: DataFrame, share: Fraction) -> DataFrame:
    """Entries (bucket, node, size, most, scans) of sets that may be similar.

    `most` is how many shingles a set has left from the bucket's first one on: it
    has no more in common with a set that shares none of those before. At least
    one of two compared entries must scan: a large set in a list of holders, or
    any in a bucket of a subset.
    """
    listed = in_company(rarest, "shingle")
    rare = listed.groupBy("node", "size").agg(F.count("*").alias("rare"))
    listed = written(listed.join(rare, ["node", "size"]), "listed-shingles")
    small = F.col("rare") <= _boundary(listed)

    own = listed.filter(small).groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("place", "shingle"))).alias("own"))
    subsets = F.transform("own", lambda one, i: F.transform(
        F.slice("own", i + 2, F.size("own")),
        lambda other: F.struct(
            F.xxhash64(one["shingle"], other["shingle"]).alias("bucket"),
            (F.col("size") - other["place"] + SUBSET).alias("most"),
        ),
    ))
    subsets = own.select("node", "size", F.inline(F.flatten(subsets)), F.lit(True).alias("scans"))
    most = F.col("size") - F.col("place") + 1
    lists = listed.filter(F.col("place") <= _spare("size", share) + 1)
    lists = lists.select("node", "size", F.col("shingle").alias("bucket"), most.alias("most"), (~small).alias("scans"))
    return in_company(written(subsets.unionByName(lists), "entries"), "bucket", "scans")


def overlap_buckets(sets: DataFrame, share: Fraction) -> DataFrame:
    """Entries of `sets` (id, n_shingles, shingles) in buckets: any two that overlap by `share` share one.

    `share` is above one half. See `similar_in_buckets` for the entries.
    """
    return _buckets(_rarest(sets, share), share)


def similar_texts(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Connect all documents that share `threshold` of their `width`-word shingles.

    Returns per row: id, n_shingles and component_id, the smallest id reached
    over links, its own included. Two documents are linked if their common
    shingles make up `threshold` (above one half) of all they have; no link is
    missed. A text with fewer words counts as one shingle. Empty and NULL texts
    have none and are linked with nothing.

    Rows with the same id are one document, linked if any of their texts is.
    Rows without an id are kept, each by itself, with a NULL component. Other
    columns are ignored. An empty table gives no rows.
    """
    share = Fraction(str(threshold))
    if not Fraction(SUBSET - 1, SUBSET) < share <= 1:
        raise ValueError(f"threshold must be above {1 - 1 / SUBSET} and at most 1, not {threshold}")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = written(shingle_table(texts, width, SAMPLED), "sampled-sets")
    nodes = written(_candidates(rows, share), "nodes")
    similar = nodes.filter("similar").select(F.col("node").alias("id")).distinct()
    sets = shingle_table(texts.join(similar, "id", "left_semi"), width).select("id", "n_shingles", "shingles").distinct()
    sets = written(sets, "sets")

    links = similar_in_buckets(overlap_buckets(sets, share), sets, share)
    # Equal sets, and all texts of one id, are linked through their id.
    copies = rows.filter("id is not null").join(nodes, ["set_a", "set_b", "n_shingles"]).filter("id != node")
    links = links.unionByName(copies.select(F.col("id").alias("hub"), "node"))
    labelled = rows.select("id", "n_shingles").join(connected_components(links), F.col("id") == F.col("node"), "left")
    return labelled.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
