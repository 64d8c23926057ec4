"""Packing tokenized documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemashift.llm.storage import written
from schemashift.llm.subwords import token_encoder

# Pieces packed together in one task. Each group leaves less than one bin of
# space unused, so larger groups waste less and smaller ones spread better.
GROUP_PIECES = 4096


class Bins:
    """Bins of one capacity, each a list of piece indices.

    `best_fit` places pieces, longest first, where the least space is
    left over. `exchange` then swaps pieces between bins that are not full:
    one for one, two short ones for a longer one, or one moved outright.
    Every swap takes from a bin that holds no more than the one it fills, so
    the sum of squared fills rises with each, until nothing improves and
    drained bins have gone.
    """

    def __init__(self, sizes: list[int], capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.bins: list[list[int]] = []
        self.free: list[int] = []

    def best_fit(self) -> None:
        open_bins: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        has_free = 0  # bit f is set while some bin has f places free
        for piece in sorted(range(len(self.sizes)), key=lambda p: -self.sizes[p]):
            size = self.sizes[piece]
            fitting = has_free >> size
            if fitting:
                free = size + (fitting & -fitting).bit_length() - 1
                target = open_bins[free].pop()
                if not open_bins[free]:
                    has_free ^= 1 << free
                self.bins[target].append(piece)
            else:
                free, target = self.capacity, len(self.bins)
                self.bins.append([piece])
                self.free.append(0)
            self.free[target] = left = free - size
            open_bins[left].append(target)
            has_free |= 1 << left

    def exchange(self) -> None:
        """Swap pieces between underfull bins until no swap raises the fill."""
        self._where: list[dict[tuple[int, int], None]] = [{} for _ in range(self.capacity + 1)]
        self._present = 0  # bit s is set while an underfull bin holds a piece of size s
        underfull = [b for b in range(len(self.bins)) if self.free[b] > 0]
        for b in underfull:
            for piece in self.bins[b]:
                self._index(b, piece)
        queue = sorted(underfull, key=lambda b: self.free[b])
        while queue:
            again = []
            for b in queue:
                while self.bins[b] and self.free[b] > 0 and self._improve(b):
                    again.append(b)
            queue = sorted(dict.fromkeys(again), key=lambda b: self.free[b])
        self.bins = [pieces for pieces in self.bins if pieces]

    def _index(self, b: int, piece: int) -> None:
        self._where[self.sizes[piece]][b, piece] = None
        self._present |= 1 << self.sizes[piece]

    def _unindex(self, b: int, piece: int) -> None:
        size = self.sizes[piece]
        del self._where[size][b, piece]
        if not self._where[size]:
            self._present ^= 1 << size

    def _improve(self, b: int) -> bool:
        """Fill bin `b` further with a longer piece of a bin no fuller than it."""
        gap, own = self.free[b], self.bins[b]
        leaving = [((), 0), *(((p,), self.sizes[p]) for p in own)]
        leaving += [((p, q), self.sizes[p] + self.sizes[q]) for i, p in enumerate(own) for q in own[:i]]
        for pieces, size in leaving:
            # Sizes from the one that fills the gap down to one more than what leaves.
            wanted = (self._present >> (size + 1)) & ((1 << gap) - 1)
            while wanted:
                extra = wanted.bit_length()
                wanted ^= 1 << (extra - 1)
                for donor, piece in self._where[size + extra]:
                    if donor != b and self.free[donor] >= gap:
                        self._swap(b, pieces, donor, piece)
                        return True
        return False

    def _swap(self, b: int, leaving: tuple[int, ...], donor: int, piece: int) -> None:
        for source, target, moved in ((b, donor, leaving), (donor, b, (piece,))):
            for p in moved:
                self._unindex(source, p)
                self.bins[source].remove(p)
                self.bins[target].append(p)
                self.free[source] += self.sizes[p]
                self.free[target] -= self.sizes[p]
                self._index(target, p)


def pack_sizes(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indices of `sizes`, grouped into bins that hold `capacity` at most."""
    bins = Bins(sizes, capacity)
    bins.best_fit()
    bins.exchange()
    return bins.bins


def token_pieces(
    docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int, id_col: str, text_col: str
) -> DataFrame:
    """Cut tokenized texts into pieces: (id, piece, start, length, ids_crc32)."""
    with open(vocabulary_path, "rb") as file:
        vocabulary = file.read()
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(vocabulary)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "").astype("<u4").tobytes() + end
                total = len(ids) // 4
                start, stop = 0, total % capacity or capacity
                for piece in range(-(-total // capacity)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(stop - start)
                    sums.append(zlib.crc32(ids[4 * start : 4 * stop]))
                    start, stop = stop, stop + capacity
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    *(pa.array(values, pa.int64()) for values in (starts, lengths, sums)),
                ],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every document's tokens, closed by `end_id`, into sequences.

    Documents longer than `capacity` are cut into full pieces after a first
    one that may be shorter. Full pieces are sequences of their own. The
    others are dealt evenly into groups of a few thousand and packed within
    their group, so no task grows with the data.

    Returns one row per piece: id, piece, start, length, ids_crc32,
    sequence_id and offset. A NULL or empty text is one piece holding only
    `end_id`; repeated rows are packed once each. Other columns are ignored.
    """
    pieces = written(token_pieces(docs, vocabulary_path, capacity, end_id, id_col, text_col), "token-pieces")
    # The row number spreads equal documents evenly over the groups.
    pieces = pieces.withColumn("row", F.monotonically_increasing_id())
    full = F.col("length") == capacity
    short = pieces.filter(~full)
    groups = max(1, -(-short.count() // GROUP_PIECES))

    def pack(table: pa.Table) -> pa.Table:
        sizes = table.column("length").to_numpy()
        sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        for number, members in enumerate(pack_sizes(sizes.tolist(), capacity)):
            held = sizes[members]
            sequence[members] = number
            offset[members] = np.cumsum(held) - held
        # Packed sequences get even numbers, full pieces odd ones.
        first = table.column("group")[0].as_py() * GROUP_PIECES * 4
        kept = table.drop_columns(["row", "group"])
        kept = kept.append_column("sequence_id", pa.array(2 * (first + sequence)))
        return kept.append_column("offset", pa.array(offset))

    schema = pieces.drop("row").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    packed = (
        short.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
        .groupBy("group")
        .applyInArrow(pack, schema.schema)
    )
    alone = pieces.filter(full).select(
        *schema.columns[:-2], (2 * F.col("row") + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return packed.unionByName(alone).withColumnRenamed("id", id_col)
