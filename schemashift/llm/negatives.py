"""Hard negatives for contrastive training, by a threshold search over sorted components.

Vectors are dealt to groups of a fixed size, and every group meets every block
of anchors. A group sorts its vectors by each component. For an anchor, all
these lists are read from the end that its component's sign favours, and each
vector met is scored at once. The components where the reading stands bound the
score of any vector not met yet, which tells when the search is done.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemashift.llm.storage import written

# Vectors and anchors that one task holds.
GROUP_ROWS, BLOCK_ANCHORS = 16_384, 1_024
# Entries of each list that are read first; every further read is twice as deep.
FIRST_READ = 32
# Beyond any score.
_ENDLESS = 1 << 62


class SortedComponents:
    """Vectors of whole numbers with a sorted list of them per component."""

    def __init__(self, vectors: np.ndarray, places: np.ndarray):
        """`places` are the rows' places in the order in which equal scores go."""
        self._vectors, self._places = vectors, places
        self._order = np.argsort(vectors, axis=0, kind="stable").T
        self._sorted = np.take_along_axis(vectors.T, self._order, axis=1)

    def _read(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Rows met for the first time, and the best score that others may have."""
        n, read, depth = len(self._vectors), 0, FIRST_READ
        met, high = np.zeros(n, bool), anchor >= 0
        while read < n:
            upto, new = min(n, read + depth), np.zeros(n, bool)
            new[self._order[high, n - upto : n - read]] = True
            new[self._order[~high, read:upto]] = True
            new &= ~met
            met |= new
            edge = np.where(high, self._sorted[:, n - upto], self._sorted[:, upto - 1])
            yield np.flatnonzero(new), int(anchor @ edge) if upto < n else -_ENDLESS
            read, depth = upto, 2 * depth

    def best(
        self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window, the `k` best allowed rows with a score in it, and their scores.

        A window is the lowest and highest value of a hundred times the score.
        Reading goes on until no row not met yet can reach the last of them, not
        even its score, or the window itself.
        """
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for new, most in self._read(anchor):
            new = new[allowed[new]]
            rows, scores = np.append(rows, new), np.append(scores, self._vectors[new] @ anchor)
            inside = [np.flatnonzero((100 * scores >= low) & (100 * scores <= high)) for low, high in windows]
            last = (np.partition(scores[held], -k)[-k] if len(held) >= k else -_ENDLESS for held in inside)
            if all(most < kth or 100 * most < low for kth, (low, _) in zip(last, windows, strict=True)):
                break
        found = []
        for held in inside:
            held = held[np.lexsort((self._places[rows[held]], -scores[held]))][:k]
            found.append((rows[held], scores[held]))
        return found


def _matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(table.num_rows, -1)


def _best_rows(anchors: DataFrame, vectors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The `k` best rows per anchor and window, of the anchor's label or of all others.

    `anchors` have windows: an array of (target, low, high), where target tells
    them apart. Returns (anchor, target, id, score, rank). Vectors of different
    lengths do not meet.
    """
    groups, blocks = vectors.count() // GROUP_ROWS + 1, anchors.count() // BLOCK_ANCHORS + 1

    def search(anchors: pa.Table, group: pa.Table) -> pa.Table:
        owners, targets, rows, scores = [], [], [], []
        if anchors.num_rows and group.num_rows:
            places = np.argsort(pc.sort_indices(group["id"]).to_numpy())
            lists, labels = SortedComponents(_matrix(group), places), group["label"].to_numpy()
            for i, (anchor, label) in enumerate(zip(_matrix(anchors), anchors["label"].to_numpy(), strict=True)):
                allowed = labels != label
                if same_label:
                    allowed = ~(allowed | pc.equal(group["id"], anchors["id"][i]).to_numpy())
                windows = anchors["windows"][i].as_py()
                found = lists.best(anchor, allowed, [(w["low"], w["high"]) for w in windows], k)
                for window, (best, score) in zip(windows, found, strict=True):
                    owners += [i] * len(best)
                    targets += [window["target"]] * len(best)
                    rows.append(best)
                    scores.append(score)
        rows, scores = (np.concatenate([*x, np.zeros(0, np.int64)]) for x in (rows, scores))
        ids = anchors["id"].take(pa.array(owners, pa.int64())), group["id"].take(pa.array(rows))
        return pa.table([ids[0], pa.array(targets, anchors.schema.field("id").type), ids[1], pa.array(scores)], names)

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int):
        """Each row in one of `n` places, repeated for all `m` of the other side."""
        place, others = F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
        dealt = df.withColumn("length", F.size("vector")).withColumn(own, place).withColumn(other, others)
        return dealt.groupBy("block", "group", "length")

    names, kind = ["anchor", "target", "id", "score"], vectors.schema["id"].dataType.simpleString()
    sides = dealt(anchors, "block", blocks, "group", groups), dealt(vectors, "group", groups, "block", blocks)
    found = sides[0].cogroup(sides[1]).applyInArrow(search, f"anchor {kind}, target {kind}, id {kind}, score long")
    order = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
) -> DataFrame:
    """For each anchor and positive, the most similar rows of other labels in a window.

    `vectors` has id, label and vector, an array of whole numbers; scores are
    inner products. An anchor's positives are the `n_positives` best other rows
    of its label. Negatives score from `lowest` to `highest` percent of the
    positive, so that rows as close as a positive, which may be unlabelled
    positives, stay out. Equal scores go by ascending id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Rows with a NULL id, label, vector or component take no
    part. Of rows with the same id, the one with the smallest label and vector
    counts. Other columns are ignored. An empty table gives no rows.
    """
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & ~F.exists("vector", F.isnull) & (F.size("vector") > 0)
    row = F.min(F.struct("label", "vector")).alias("row")
    rows = written(vectors.filter(whole).groupBy("id").agg(row).select("id", "row.*"), "vectors")
    anchors = rows.filter(is_anchor)

    def windows(low: str, high: str, target: str) -> Column:
        return F.expr(f"struct({target} as target, {low} as low, {high} as high)")

    everything = F.array(windows(f"{-_ENDLESS}L", f"{_ENDLESS}L", "id"))
    positives = written(_best_rows(anchors.withColumn("windows", everything), rows, n_positives, True), "positives")
    positives = positives.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score"))
    own = windows(f"{lowest} * positive_score", f"{highest} * positive_score", "positive")
    own = positives.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(own).alias("windows"))
    found = _best_rows(written(anchors.join(own, "id"), "anchors"), rows, n_negatives, False)
    found = found.withColumnRenamed("target", "positive").join(positives, ["anchor", "positive"])
    return found.select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
