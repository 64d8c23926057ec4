"""Ranked search for many queries at once, by reading impact-sorted lists.

Documents are dealt to tasks. Each task sorts, per term of the queries, its
documents by what the term adds to their score, and reads these lists from the
top without ever looking up a document. What was read of a document is its
lower bound, and what the lists may still hold is the rest of its upper bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schemashift.llm.shingles import LETTERS_DIGITS, text_blocks, word_hashes
from schemashift.llm.storage import written

# Queries that are searched in one pass over the documents; more take further passes.
QUERY_BLOCK = 5_000
# Documents whose lists a task holds at a time.
_ROWS = 8_192
# Entries of each list that are read first; every further read is twice as deep.
FIRST_READ = 64


def _term_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the hashes of its terms in order, repeats included."""
    for _, data, starts in text_blocks(texts):
        words, bounds = word_hashes(data, starts, LETTERS_DIGITS)
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield words[begin:end]


def _query_terms(queries: DataFrame) -> DataFrame:
    """Distinct terms (item, term) of the queries' texts."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, words in zip(batch.column(0), _term_hashes(batch.column(1)), strict=True):
                distinct = np.unique(words).view(np.int64)
                items = pa.array([item.as_py()] * len(distinct), batch.schema.field(0).type)
                yield pa.RecordBatch.from_arrays([items, pa.array(distinct, pa.int64())], ["item", "term"])

    kind = queries.schema["item"].dataType.simpleString()
    return queries.filter("item is not null").select("item", "text").mapInArrow(terms, f"item {kind}, term long").distinct()


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and in how many each of `terms` stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, n_docs, length = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for words in _term_hashes(batch.column(1)):
                n_docs += len(words) > 0
                length += len(words)
                holders[np.isin(terms, words)] += 1
        # Two totals take the places after the terms.
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(terms) + 2)), pa.array(np.append(holders, [n_docs, length]))], ["place", "n"]
        )

    counted = docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    totals = np.zeros(len(terms) + 2, np.int64)
    for row in counted.collect():  # one row per query term of the block
        totals[row.place] = row.n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class ImpactLists:
    """For each query term, documents sorted by what the term adds to their score."""

    def __init__(self, texts: pa.Array, terms: np.ndarray, weights: np.ndarray, n_docs: int, length: int):
        rows, places, impacts = [], [], []
        for row, words in enumerate(_term_hashes(texts)):
            found, counts = np.unique(words, return_counts=True)
            place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
            held = terms[place] == found
            place, counts = place[held], counts[held].astype(np.int64)
            size = 50 + (50 * len(words) * n_docs) // length if length else 50
            rows.append(np.full(len(place), row))
            places.append(place)
            impacts.append(weights[place] * ((1_000_000_000 * counts) // (1000 * counts + 20 * size)))
        self.n_rows = len(rows)
        row, place, impact = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, places, impacts))
        order = np.lexsort((row, -impact, place))
        self._rows, self._impacts = row[order], impact[order]
        self._starts = np.searchsorted(place[order], np.arange(len(terms) + 1))

    def top(self, terms: np.ndarray, id_places: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """The `k` best rows for a query's `terms` and their scores, none below `floor`.

        Reads on until no row outside the best can reach the last of them, not
        even its score, and nothing is left to add to their own scores. Equal
        scores go by `id_places`.
        """
        starts, ends = self._starts[terms], self._starts[terms + 1]
        starts, ends = starts[ends > starts], ends[ends > starts]
        lower = np.zeros(self.n_rows, np.int64)
        # What the unread rest of each list can add to a row, where it was not read yet.
        rest = self._impacts[starts]
        missing = np.broadcast_to(rest, (self.n_rows, len(starts))) > 0
        read, depth = starts.copy(), FIRST_READ
        while True:
            for i in np.flatnonzero(read < ends):
                upto = min(read[i] + depth, ends[i])
                rows = self._rows[read[i] : upto]
                lower[rows] += self._impacts[read[i] : upto]
                missing[rows, i] = False
                read[i] = upto
            rest = np.where(read < ends, self._impacts[np.minimum(read, ends - 1)], 0)
            depth *= 2
            upper = lower + missing @ rest
            last = max(floor, int(np.partition(lower, -k)[-k]) if len(lower) >= k else 0, 1)
            able = np.flatnonzero(upper >= last)
            if (upper[able] == lower[able]).all():
                best = able[np.lexsort((id_places[able], -lower[able]))][:k]
                return best, lower[best]


def _search_block(docs: DataFrame, queries: list[tuple[object, list[int]]], k: int) -> DataFrame:
    """The `k` best documents (place, rank, id, score) of each query, by its place in `queries`."""
    terms = np.unique(np.concatenate([np.array(held, np.int64) for _, held in queries]).view(np.uint64))
    wanted = [np.searchsorted(terms, np.array(held, np.int64).view(np.uint64)) for _, held in queries]
    n_docs, length, holders = _statistics(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holders], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Scores of the best rows that this task has seen: others must reach the last of them.
        best = np.zeros((len(wanted), k), np.int64)
        for whole in batches:
            for start in range(0, len(whole), _ROWS):
                batch = whole.slice(start, _ROWS)
                id_places = np.argsort(pc.sort_indices(batch.column(0)).to_numpy())
                lists = ImpactLists(batch.column(1), terms, weights, n_docs, length)
                found = [lists.top(query, id_places, k, int(best[i, 0])) for i, query in enumerate(wanted)]
                for i, (_, scores) in enumerate(found):
                    best[i] = np.sort(np.append(best[i], scores))[-k:]
                rows, scores = (np.concatenate(x) for x in zip(*found, strict=True))
                places = np.repeat(np.arange(len(wanted)), [len(rows) for rows, _ in found])
                columns = [pa.array(places), batch.column(0).take(pa.array(rows)), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["place", "id", "score"])

    kind = docs.schema["id"].dataType.simpleString()
    found = docs.mapInArrow(search, f"place long, id {kind}, score long")
    order = Window.partitionBy("place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The `k` highest-scoring documents for each query, with a BM25-like score.

    Terms are runs of ASCII letters and digits and all other characters beyond
    ASCII, with A-Z lower-cased. A query's terms count once each; rare ones
    weigh more, and so do repeated ones in short documents. All is computed in
    whole numbers, so ranks are exact. Documents with no term of the query are
    not returned, and equal scores go by ascending id.

    Returns the query's id, rank (from 1), the document's id and score. NULL and
    empty texts have no terms. Rows without an id take no part. Queries with the
    same id are one query with the terms of all; documents with the same id are
    ranked each by itself. Other columns are ignored. An empty table gives no
    rows.

    The documents are read twice per block of `QUERY_BLOCK` queries, whose terms
    go to every task.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).filter("id is not null")
    queries = queries.select(F.col(query_id_col).alias("item"), F.col(query_text_col).cast("string").alias("text"))
    terms = written(_query_terms(queries).groupBy("item").agg(F.collect_set("term").alias("terms")), "query-terms")
    n_blocks = terms.count() // QUERY_BLOCK + 1
    kind, spark = queries.schema["item"].dataType, docs.sparkSession
    found = spark.createDataFrame([], f"item {kind.simpleString()}, rank int, id {docs.schema['id'].dataType.simpleString()}, score long")
    for block in range(n_blocks):
        wanted = [tuple(row) for row in terms.filter(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == block).collect()]
        if wanted:
            names = spark.createDataFrame(
                [(place, item) for place, (item, _) in enumerate(wanted)], f"place long, item {kind.simpleString()}"
            )
            best = _search_block(docs, wanted, k).join(F.broadcast(names), "place")
            found = found.unionByName(best.select("item", "rank", "id", "score"))
    return found.toDF(query_id_col, "rank", id_col, "score")
