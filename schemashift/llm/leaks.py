"""Benchmark decontamination: find test items in texts, a few edits apart.

An item with an error budget of k word edits is cut into k + 1 pieces. A text
that holds the item within budget must hold one piece unchanged, so texts are
searched for pieces by hash, and only the places found are compared, with
Myers' bit-parallel edit distance over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemashift.llm.shingles import LETTERS_DIGITS, mix, text_blocks, word_hashes

# Items searched for in one pass over the texts; more take further passes.
ITEMS_PER_PASS = 20_000


def best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """(distance, end) of the place in `text` nearest to `pattern`.

    The last column of the edit matrix lives in two integers with one bit per
    pattern word, and each text word updates all bits at once.
    """
    where: dict[int, int] = {}
    for i, word in enumerate(pattern):
        where[word] = where.get(word, 0) | 1 << i
    every, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    rises, falls, distance = every, 0, len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        equal = where.get(word, 0)
        diagonal = ((((equal & rises) + rises) ^ rises) | equal | falls) & every
        across_rises = falls | (every & ~(diagonal | rises))
        across_falls = diagonal & rises
        distance += bool(across_rises & last) - bool(across_falls & last)
        across_rises, across_falls = across_rises << 1 & every, across_falls << 1 & every
        rises = across_falls | (every & ~(diagonal | across_rises))
        falls = diagonal & across_rises
        best = min(best, (distance, end))
    return best


class PieceIndex:
    """The pieces of all items, by length and hash."""

    def __init__(self, items: list[str], max_edit_share: float, min_words: int):
        words, bounds = [], [0]
        for _, data, starts in text_blocks(pa.array(items, pa.string())):
            hashes, edges = word_hashes(data, starts, LETTERS_DIGITS)
            words.append(hashes)
            bounds += (edges[1:] + bounds[-1]).tolist()
        words = np.concatenate(words) if words else np.zeros(0, np.uint64)
        self.items = [words[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.budgets = [int(max_edit_share * len(item)) for item in self.items]
        pieces: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for number, (item, budget) in enumerate(zip(self.items, self.budgets, strict=True)):
            if len(item) < max(1, min_words):
                continue
            edges = [len(item) * i // (budget + 1) for i in range(budget + 2)]
            for begin, end in zip(edges[:-1], edges[1:], strict=True):
                window = window_hashes(np.array(item[begin:end], np.uint64), end - begin)
                pieces.setdefault(end - begin, {}).setdefault(int(window[0]), []).append((number, begin))
        self.pieces = pieces
        self.tables = {}
        for length, found in pieces.items():
            seen = np.zeros(1 << 20, dtype=bool)
            hashes = np.sort(np.fromiter(found, np.uint64, len(found)))
            seen[hashes >> np.uint64(44)] = True
            self.tables[length] = (seen, hashes)

    def matches(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, end word, distance) of each item's best place in a text."""
        places: dict[tuple[int, int], set[int]] = {}
        for length, (seen, hashes) in self.tables.items():
            windows = window_hashes(words, length)
            at = np.flatnonzero(seen[windows >> np.uint64(44)])
            at = at[np.isin(windows[at], hashes)]
            texts = np.searchsorted(bounds, at, side="right") - 1
            inside = at + length <= bounds[texts + 1]
            for text, i in zip(texts[inside].tolist(), at[inside].tolist(), strict=True):
                for item, begin in self.pieces[length][int(windows[i])]:
                    places.setdefault((text, item), set()).add(i - begin)
        for (text, item), begins in places.items():
            pattern, budget = self.items[item], self.budgets[item]
            best = (budget + 1, 0)
            for begin in sorted(begins):
                first = max(int(bounds[text]), begin - budget)
                stop = min(int(bounds[text + 1]), begin + len(pattern) + budget)
                distance, end = best_match(pattern, words[first:stop].tolist())
                best = min(best, (distance, first + end - int(bounds[text])))
            if best[0] <= budget:
                yield text, item, best[1], best[0]


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of `length` words."""
    factors = mix(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total += words[i : i + count] * factors[i]
    return mix(total)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    min_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Test items found in each whole text: (id, item_id, end_word, distance).

    A row says that the text holds the item with `distance` words inserted,
    deleted or replaced, at most `max_edit_share` of the item's words, ending
    before word `end_word`; of several places the nearest is given. Items of
    fewer than `min_words` words, empty or NULL ones among them, are too
    common to tell a leak and match nothing. Empty and NULL texts hold no
    item. Repeated rows are each reported. Other columns are ignored.

    Items are searched for in blocks, each sent to all executors and matched
    against all texts.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
    blocks = max(1, -(-items.count() // ITEMS_PER_PASS))
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kinds = narrow.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    found = None
    for number in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).toArrow()
        leaks = narrow.mapInArrow(
            _matcher(block, max_edit_share, min_words),
            f"id {kinds[0]}, item {kinds[1]}, end_word long, distance int",
        )
        found = leaks if found is None else found.unionByName(leaks)
    return found.withColumnsRenamed({"id": id_col, "item": "item_id"})


def _matcher(items: pa.Table, max_edit_share: float, min_words: int):
    names = items.column("item").combine_chunks()
    texts = items.column("text").to_pylist()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PieceIndex(texts, max_edit_share, min_words)
        for batch in batches:
            rows = [
                (row + text, item, end, distance)
                for row, data, starts in text_blocks(batch.column(1))
                for text, item, end, distance in index.matches(*word_hashes(data, starts, LETTERS_DIGITS))
            ]
            text, item, end, distance = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(text, pa.int64())),
                    names.take(pa.array(item, pa.int64())),
                    pa.array(end, pa.int64()),
                    pa.array(distance, pa.int32()),
                ],
                ["id", "item", "end_word", "distance"],
            )

    return match
