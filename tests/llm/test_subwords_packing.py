"""Token counts and packed sequences, against the tokenizer library itself."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from schemashift.llm.packing import pack_documents, pack_sizes
from schemashift.llm.subwords import MergeCounter, count_tokens, token_encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    None, "", " ", "a  b   c", "a\n b\n\n  c  ", "it's <|endoftext|> here<|endoftext|>", "日本語 ² Ⅷ",
    "x" * 5000, "word " * 3000, "\x1c \x85\xa0 　",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_random_runs_of_space_and_signs_get_the_library_s_tokens(library):
    with open(PATH, "rb") as file:
        vocabulary = file.read()
    count, encode = MergeCounter(vocabulary), token_encoder(vocabulary)
    random.seed(1)
    parts = [" ", "  ", "\n", "\t", "a", "é", "1", "!", "'s", "\xa0", "\x1c", "<|endoftext|>", "the", "²"]
    for _ in range(3000):
        text = "".join(random.choice(parts) for _ in range(random.randint(0, 9)))
        expected = library.encode(text, add_special_tokens=False).ids
        assert encode(text).tolist() == expected, repr(text)
        assert count(text) == len(expected), repr(text)


def test_counts_of_odd_texts(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, id string")
    rows = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, PATH).collect()}
    for i, text in enumerate(t or "" for t in TEXTS):
        assert rows[i] == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


def test_packed_pieces_hold_every_token_once(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, id string")
    rows = pack_documents(docs, PATH, capacity=64).collect()
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
        ids = [*library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    for held in bins.values():
        ends = 0
        for offset, length in sorted(held):
            assert offset == ends
            ends += length
        assert ends <= 64
    total = sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in TEXTS)
    assert sum(r.length for r in rows) == total
    assert pack_documents(docs.limit(0), PATH).count() == 0


def test_exchange_never_needs_more_bins_and_fills_what_can_be_filled():
    assert len(pack_sizes([6, 5, 5, 4, 4, 3, 3], 10)) == 3
    random.seed(2)
    for _ in range(200):
        sizes = [random.randint(1, 99) for _ in range(random.randint(0, 60))]
        bins = pack_sizes(sizes, 100)
        assert sorted(i for b in bins for i in b) == list(range(len(sizes)))
        assert all(0 < sum(sizes[i] for i in b) <= 100 for b in bins)


def test_long_runs_of_spaces_are_encoded():
    with open(PATH, "rb") as file:
        encode = token_encoder(file.read())
    assert encode(" " * 2_000_000).sum() > 0
