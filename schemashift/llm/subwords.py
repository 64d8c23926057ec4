"""Token counts and token ids of whole texts under a byte-level BPE vocabulary.

Texts are cut at single spaces that stand next to a visible character. The
vocabulary's splitting rule starts a new piece at each of them, so every cut
part can be counted or encoded by itself, and remembered.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# The splitting rule of byte-level vocabularies of this family.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_INNER_SPACE = re.compile(r"\s \s|\s \Z")
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# A worker forgets its parts once it holds this many; parts of more
# characters are never remembered. Together they bound its memory.
REMEMBERED_PARTS = 600_000
REMEMBERED_CHARS = 40


class Remembered(dict):
    """Results by part, computed when first asked for, within a fixed size."""

    def __init__(self, compute: Callable[[str], object]):
        super().__init__()
        self._compute = compute

    def __missing__(self, part: str):
        result = self._compute(part)
        if len(part) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_PARTS:
                self.clear()
            self[part] = result
        return result


class PartMap:
    """Applies a function to each independent part of a text."""

    def __init__(self, compute: Callable[[str], object]):
        self._bare = Remembered(compute)
        self._spaced = Remembered(lambda part: compute(" " + part))

    def __getitem__(self, part: str):
        return self._spaced[part[1:]] if part[:1] == " " else self._bare[part]

    def __call__(self, text: str) -> Iterator:
        cut = _SAFE_SPACE.split(text) if _INNER_SPACE.search(text) else text.split(" ")
        yield self._bare[cut[0]]
        yield from map(self._spaced.__getitem__, cut[1:])


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes, in
    order, for the characters from U+0100 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class MergeCounter:
    """Counts the tokens of a text by merging adjacent pairs, lowest rank first.

    Each piece starts as one symbol per byte in a linked list. A heap holds
    the ranks of its adjacent pairs; every merge joins two symbols, so the
    count is the number of bytes minus the number of merges.
    """

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        symbols = {char: byte for byte, char in enumerate(byte_alphabet())}
        self._ranks: dict[int, int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._ranks[symbols[left] << 32 | symbols[right]] = rank
            symbols[left + right] = 256 + rank
        specials = [re.escape(t["content"]) for t in spec["added_tokens"] if t["special"]]
        self._special = re.compile("|".join(specials)) if specials else None
        self._parts = PartMap(self._count_part)

    def __call__(self, text: str) -> int:
        return sum(self._parts(text))

    def _count_part(self, part: str) -> int:
        if part[part[:1] == " " :].isalpha():
            return self.count_piece(part)
        found = self._special.findall(part) if self._special else []
        pieces = [p for text in (self._special.split(part) if found else [part]) for p in PIECES.findall(text)]
        return len(found) + sum(self.count_piece(p) if p == part else self._parts[p] for p in pieces)

    def count_piece(self, piece: str) -> int:
        """Tokens of one piece: its bytes minus the merges that apply to it."""
        symbols = [*piece.encode("utf-8", "replace")]
        size = len(symbols)
        shift = max(12, size.bit_length())  # a heap entry holds a rank and a place
        place = (1 << shift) - 1
        rank_of = self._ranks.get
        heap = [
            rank << shift | i
            for i, (left, right) in enumerate(zip(symbols, symbols[1:], strict=False))
            if (rank := rank_of(left << 32 | right)) is not None
        ]
        heapq.heapify(heap)
        merges = 0
        symbols.append(-1)  # stands beyond either end and in merged-away places
        after, before = [*range(1, size + 2)], [*range(-1, size)]
        while heap:
            lowest = heapq.heappop(heap)
            rank, left = lowest >> shift, lowest & place
            right = after[left]
            if rank_of(symbols[left] << 32 | symbols[right]) != rank:
                continue  # one of the two has merged with another symbol meanwhile
            merges += 1
            symbols[left] = merged = 256 + rank
            symbols[right] = -1
            after[left] = beyond = after[right]
            before[beyond] = left
            if (rank := rank_of(merged << 32 | symbols[beyond])) is not None:
                heapq.heappush(heap, rank << shift | left)
            earlier = before[left]
            if (rank := rank_of(symbols[earlier] << 32 | merged)) is not None:
                heapq.heappush(heap, rank << shift | earlier)
        return size - merges


@functools.lru_cache(maxsize=2)
def _counter(vocabulary: bytes) -> MergeCounter:
    return MergeCounter(vocabulary)


def count_tokens(
    docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every whole text: (id, n_bytes, n_tokens).

    One row per input row, repeated rows included. A NULL text counts as
    empty: zero bytes, zero tokens. Special strings inside a text count as
    one token each; none are added. Other columns are ignored. The vocabulary
    (a `tokenizers` JSON file of fixed size) is read once and sent along.
    """
    with open(vocabulary_path, "rb") as file:
        vocabulary = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            counts = [counter(text.as_py() or "") for text in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    narrow = docs.select(
        F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    )
    kind = narrow.schema["id"].dataType.simpleString()
    counted = narrow.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)


class TokenEncoder:
    """Token ids of whole texts under a `tokenizers` JSON vocabulary.

    The merges of these vocabularies are numbered in rank order, so the ids
    serve as ranks for `tiktoken`, which gives the same ids several times
    faster. A vocabulary that is numbered otherwise is refused. Texts that
    `tiktoken` gives up on, such as a million spaces in a row, go to
    `tokenizers` itself.
    """

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        merged = [
            ids["".join(pair.split(" ") if isinstance(pair, str) else pair)]
            for pair in spec["model"]["merges"]
        ]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids do not follow the rank of its merges")
        special = {t["content"]: t["id"] for t in spec["added_tokens"] if t["special"]}
        byte_of = {char: byte for byte, char in enumerate(byte_alphabet())}
        self._encoding = tiktoken.Encoding(
            "vocabulary",
            pat_str=PIECES.pattern,
            mergeable_ranks={
                bytes(byte_of[char] for char in token): i for token, i in ids.items() if token not in special
            },
            special_tokens=special,
        )
        self._vocabulary, self._patient = vocabulary, None

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            self._patient = self._patient or Tokenizer.from_buffer(self._vocabulary)
            return np.array(self._patient.encode(text, add_special_tokens=False).ids, np.uint32)


@functools.lru_cache(maxsize=2)
def token_encoder(vocabulary: bytes) -> TokenEncoder:
    return TokenEncoder(vocabulary)
