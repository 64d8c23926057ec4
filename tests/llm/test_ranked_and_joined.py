"""Hard negatives, ranked search and the n-gram join against plain versions of them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from schemashift.llm.negatives import SortedComponents, hard_negatives
from schemashift.llm.search import ImpactLists, search_documents
from schemashift.llm.setjoin import similar_texts


def plain_components(texts: dict, width: int, share: int) -> dict:
    def shingles(text: str | None) -> set:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets, component = {key: shingles(text) for key, text in texts.items()}, {key: key for key in texts}
    for a in texts:
        for b in texts:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {key: low if c == high else c for key, c in component.items()}
    return {key: (len(sets[key]), component[key]) for key in texts}


def made_up_texts() -> dict:
    """Texts made up for the test: copies with edits, and a passage that many share."""
    dice = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    passage, texts = dice.choices(words, k=40), []
    for size in (4, 7, 12, 30, 80, 300):
        for _ in range(3):
            original = dice.choices(words, k=size)
            texts.append(original)
            for _ in range(12):
                copy = list(original)
                for _ in range(dice.randint(0, max(1, size // 25))):
                    copy[dice.randrange(size)] = dice.choice(words)
                texts.append(copy)
    texts += [passage + dice.choices(words, k=dice.randint(1, 12)) for _ in range(40)]
    found = dict(enumerate(" ".join(text) for text in texts))
    odd = [None, "", " \n\t", "Word", "word", "WORD ", "Ünïcode text", "x" * 100_000, "a b a b a b a b"]
    return found | {len(found) + i: text for i, text in enumerate(odd)}


def test_ngram_join_finds_every_link(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(key, text, "other") for key, text in texts.items()], "doc_id long, text string, node string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(docs, 4, 0.85).collect()}
    assert found == plain_components(texts, 4, 85)


def test_ngram_join_of_odd_rows(spark):
    rows = [(None, "a b c d e"), (3, "a b c d e"), (2, "a b c d e"), (2, "a b c d e"), (2, "q r s t u"), (1, "q r s t u")]
    found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found.collect()) == [(0, 0), (1, 1), (2, 1), (2, 1), (2, 1), (3, 1)]
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
    with pytest.raises(ValueError):
        similar_texts(found.withColumn("text", F.lit("")), threshold=0.4)


def plain_negatives(rows: dict) -> set:
    found = set()
    for a, (label, anchor) in rows.items():
        if a % 10:
            continue
        score = {key: int(np.dot(anchor, vector)) for key, (_, vector) in rows.items()}
        order = sorted(rows, key=lambda key: (-score[key], key))
        for p in [key for key in order if rows[key][0] == label and key != a][:5]:
            held = [n for n in order if rows[n][0] != label and 50 * score[p] <= 100 * score[n] <= 95 * score[p]]
            found |= {(a, p, i + 1, n, score[p], score[n]) for i, n in enumerate(held[:3])}
    return found


def test_hard_negatives_match_a_plain_search(spark):
    dice = np.random.default_rng(3)
    # Few different values, so that many scores are equal.
    rows = {i: (int(dice.integers(3)), dice.integers(-2, 4, 6).tolist()) for i in range(400)}
    odd = [(None, 1, [1] * 6), (1000, None, [1] * 6), (1001, 1, None), (1002, 1, [1, None, 1, 1, 1, 1]), (1003, 1, []), (1010, 1, [9, 9])]
    table = [(key, label, vector) for key, (label, vector) in rows.items()]
    vectors = spark.createDataFrame(table + table[:20] + odd, "id long, label int, vector array<long>")
    found = [tuple(r) for r in hard_negatives(vectors, F.col("id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_negatives(rows)
    assert hard_negatives(vectors.limit(0), F.col("id") % 10 == 0).isEmpty()


def test_threshold_search_stops_early():
    vectors = np.random.default_rng(1).integers(0, 5, (4000, 3))
    vectors[:9] = 100
    lists = SortedComponents(vectors, np.arange(len(vectors)))
    reads = list(lists._read(np.array([1, 1, 1])))
    [(rows, _)] = lists.best(np.array([1, 1, 1]), np.ones(len(vectors), bool), [(0, 1 << 40)], 5)
    assert rows.tolist() == [0, 1, 2, 3, 4] and reads[0][1] < 300 and len(reads[0][0]) < 200


def plain_search(docs: dict, queries: dict, k: int) -> set:
    def terms(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts, found = {key: Counter(terms(text)) for key, text in docs.items()}, set()
    n, length = sum(1 for c in counts.values() if c), sum(sum(c.values()) for c in counts.values())
    holders = Counter(term for c in counts.values() for term in c)
    for item, text in queries.items():
        scores = {}
        for key, count in counts.items():
            size = 50 + (50 * sum(count.values()) * n) // length
            scores[key] = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * ((10**9 * count[t]) // (1000 * count[t] + 20 * size))
                for t in set(terms(text)) if count[t]
            )
        best = sorted((key for key in scores if scores[key] > 0), key=lambda key: (-scores[key], key))[:k]
        found |= {(item, i + 1, key, scores[key]) for i, key in enumerate(best)}
    return found


def test_search_matches_a_plain_search(spark):
    dice = random.Random(2)
    words = [f"T{int(dice.paretovariate(0.7))}" for _ in range(4000)]
    docs = {i: " ".join(dice.choices(words, k=dice.randint(1, 60))) for i in range(600)}
    docs |= {600: None, 601: "", 602: "?!", 603: docs[5], 604: docs[5].lower(), 605: "T1 " * 50_000, 606: "Ünï_t1"}
    queries = {0: "t1 t2, T3 t3", 1: "T900 t17 T5 t1 t4", 2: None, 3: "nowhere", 4: "ünï", 5: docs[5]}
    table = spark.createDataFrame(list(docs.items()) + [(None, "t1")], "doc_id long, text string").withColumn("score", F.lit("x"))
    asked = spark.createDataFrame(list(queries.items()), "item_id int, text string")
    found = [tuple(r) for r in search_documents(table, asked, 20).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_search(docs, queries, 20)
    assert search_documents(table.limit(0), asked).isEmpty() and search_documents(table, asked.limit(0)).isEmpty()


def test_impact_lists_of_texts_without_terms():
    lists = ImpactLists(pa.array(["", None]), np.array([5], np.uint64), np.array([1]), 0, 0)
    rows, scores = lists.top(np.array([0]), np.arange(2), 3, 0)
    assert not len(rows) and not len(scores)
