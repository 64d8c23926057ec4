"""Near-duplicate documents: MinHash candidates, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemashift.llm.buckets import in_company, similar_in_buckets
from schemashift.llm.components import connected_components
from schemashift.llm.setjoin import SUBSET, overlap_buckets
from schemashift.llm.shingles import mix, shingle_sets
from schemashift.llm.similarity import shingle_table
from schemashift.llm.storage import written

# Two sets that share 80 % of their shingles meet in one of the buckets with a
# chance of 1 - (1 - 0.8 ** 5) ** 28, all but one in 70,000.
BANDS, BAND_BINS = 28, 5
BINS = BANDS * BAND_BINS
# For each bin, all bins in an order of its own: where an empty one looks for a value.
_DONORS = np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1)
_FACTORS = mix(np.arange(7, 7 + BINS, dtype=np.uint64)).reshape(BANDS, BAND_BINS) | np.uint64(1)
_TAGS = mix(np.arange(BANDS, dtype=np.uint64))


def bucket_keys(shingles: np.ndarray) -> np.ndarray:
    """The buckets of a sorted set of hashed shingles, by one-permutation hashing.

    The range of hashes is cut into bins, each represented by its smallest
    hash. An empty bin takes the value of the first filled one in its own
    random order, so it agrees between two sets as often as a filled one.
    """
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(bins, prepend=np.uint64(BINS)))
    values, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    values[bins[first]], filled[bins[first]] = shingles[first], True
    if not filled.all():
        empty = np.flatnonzero(~filled)
        donors = _DONORS[empty]
        values[empty] = values[donors[np.arange(len(empty)), filled[donors].argmax(axis=1)]]
    return mix((values.reshape(BANDS, BAND_BINS) * _FACTORS).sum(axis=1, dtype=np.uint64) ^ _TAGS)


def _fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """Per row of `docs` (id, text): id, set size, set identity and buckets."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1024):
                batch = whole.slice(start, 1024)
                sizes, sums, buckets = [], [], []
                for shingles in shingle_sets(batch.column(1), width):
                    sizes.append(len(shingles))
                    sums.append((shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)))
                    buckets.append(bucket_keys(shingles).view(np.int64) if len(shingles) else None)
                sums = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(sizes, pa.int64()),
                        pa.array(sums[:, 0]),
                        pa.array(sums[:, 1]),
                        pa.array(buckets, pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "set_a", "set_b", "buckets"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    fields = "n_shingles long, set_a long, set_b long, buckets array<long>"
    return docs.select("id", "text").mapInArrow(fingerprint, f"id {kind}, {fields}")


def _comparable(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """Entries with `most`, the number of their shingles that other sets have too."""
    shingles = sets.select("id", F.explode("shingles").alias("shingle"))
    holders = shingles.groupBy("shingle").agg(F.min("id").alias("node"), F.max("id").alias("last"))
    alone = holders.filter("node = last").groupBy("node").agg(F.count("*").alias("n_alone"))
    # Written, so that this is counted once.
    joined = entries.join(written(alone, "shingles-alone"), "node", "left")
    most = F.col("size") - F.coalesce("n_alone", F.lit(0))
    return written(joined.select("bucket", "node", "size", most.alias("most"), F.lit(True).alias("scans")), "entries")


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents that share `threshold` of their `width`-word shingles.

    Returns per row: id, n_shingles, component_id (the smallest id reached
    over links, its own included) and kept (whether that is its own id). Two
    documents are linked if their common shingles make up `threshold` of all
    they have; equal ones always are. A text with fewer words counts as one
    shingle. Empty and NULL texts have none and are linked with nothing.

    Rows with the same id are one document, linked if any of their texts is.
    Rows without an id are kept, each by itself, with a NULL component. Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = written(_fingerprints(texts, width), "fingerprints")
    # Equal sets are one node, named by the smallest id among them.
    filled = rows.filter("n_shingles > 0 and id is not null")
    first = F.min(F.struct("id", "buckets", F.col("n_shingles").alias("size"))).alias("first")
    nodes = written(
        filled.groupBy("set_a", "set_b").agg(first).select("set_a", "set_b", "first.*").withColumnRenamed("id", "node"),
        "distinct-sets",
    )
    entries = in_company(nodes.select(F.explode("buckets").alias("bucket"), "node", "size").distinct(), "bucket")
    sharing = written(entries.select(F.col("node").alias("id")).distinct(), "sharing")
    sets = shingle_table(texts.join(sharing, "id", "left_semi"), width).select("id", "shingles").distinct()
    sets = written(sets, "sharing-sets")
    share = Fraction(str(threshold))

    def finer(crowded: DataFrame) -> DataFrame:
        return overlap_buckets(crowded.withColumn("n_shingles", F.size("shingles").cast("long")), share)

    can_cut = share > Fraction(SUBSET - 1, SUBSET)
    links = similar_in_buckets(_comparable(entries, sets), sets, share, finer if can_cut else None)
    components = written(connected_components(links), "components")

    named = rows.select("id", "n_shingles", "set_a", "set_b").join(
        nodes.select("set_a", "set_b", "node"), ["set_a", "set_b"], "left"
    )
    # Rows that share an id but not their text are tied together by the id.
    labelled = named.join(components, "node", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "node", "id"))
    return labelled.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
