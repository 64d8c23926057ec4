"""Sets of shingles as tables, and the exact comparison of pairs of them."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemashift.llm.shingles import mix, shingle_sets

# Rows turned into sets at a time, so that memory does not grow with the batch.
_ROWS = 1024


def shingle_table(docs: DataFrame, width: int, one_in: int = 1) -> DataFrame:
    """Per row of `docs` (id, text): id, n_shingles, set_a, set_b and shingles.

    `shingles` are the distinct ones as sorted 64-bit hashes, and of those only
    one in `one_in`, the same of all rows. `set_a` and `set_b` identify the
    whole set. NULL texts, and texts without words, have an empty one.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), _ROWS):
                batch = whole.slice(start, _ROWS)
                sizes, sums, offsets, kept = [], [], [0], []
                for shingles in shingle_sets(batch.column(1), width):
                    sizes.append(len(shingles))
                    sums.append((shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)))
                    kept.append(shingles[shingles % np.uint64(one_in) == 0])
                    offsets.append(offsets[-1] + len(kept[-1]))
                sums = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
                values = np.concatenate(kept).view(np.int64) if kept else np.zeros(0, np.int64)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]), lists],
                    ["id", "n_shingles", "set_a", "set_b", "shingles"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    fields = "n_shingles long, set_a long, set_b long, shingles array<long>"
    return docs.select("id", "text").mapInArrow(sets, f"id {kind}, {fields}")


def similar_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs (hub, node) whose sets overlap by `threshold` or more.

    `sets` has columns id and shingles (all of them, as `shingle_table` gives
    them). The overlap is the number of common shingles over all of both.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                both = np.sort(np.concatenate([one.values.to_numpy(), other.values.to_numpy()]), kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(common * threshold.denominator >= threshold.numerator * (len(both) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["hub", "node"]).filter(pa.array(linked, pa.bool_()))

    one, other = (sets.select(F.col("id").alias(side), F.col("shingles").alias(f"{side}_set")) for side in ("node", "hub"))
    both = pairs.join(one, "node").join(other, "hub").select("hub", "node", "hub_set", "node_set")
    kind = pairs.schema["node"].dataType.simpleString()
    return both.mapInArrow(compare, f"hub {kind}, node {kind}")
