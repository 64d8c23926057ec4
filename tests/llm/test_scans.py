"""Operators that look at one text at a time, on small and odd texts."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from schemashift.llm.leaks import best_match, find_leaks
from schemashift.llm.licenses import scan_licenses
from schemashift.llm.pseudonyms import Permutation, Pseudonymizer, luhn_digit, pseudonymize
from schemashift.llm.quality import apply_quality_rules
from schemashift.llm.toxicity import CharacterModel, fit_toxicity, score_toxicity

WORD = r"[^\x20\x09-\x0D]+"


def docs_of(spark, texts):
    """Documents with columns that operators might trip over."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n_words int")


def measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    symbols = re.findall(r"[#*$%&|<>]", text)
    return len(words), sum(map(len, words)), len(symbols), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_match_a_plain_count(spark, data_root):
    odd = [None, "", " ", "a", "a b", "a b c a b c", "a a a a a", " a\n a\n\na", "é\x0b#<>\x1cx", "the cat " * 40]
    texts = odd + [r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()]
    for row in apply_quality_rules(docs_of(spark, texts)).collect():
        assert tuple(row)[1:6] == measures(texts[row.doc_id]), texts[row.doc_id]
    assert apply_quality_rules(docs_of(spark, odd).limit(0)).count() == 0


MIT = """Copyright 2020 Jane Doe

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
CLAUSES = """* Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
  in the documentation and/or other materials provided with the distribution.
"""
NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
BSD = f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{CLAUSES}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_license_names_and_wording(spark):
    notice = "Licensed under the terms of the Apache\nLicense, Version 2.0"
    texts = [None, "", "limit license", "The MIT  License; mit-license", notice, MIT, MIT.replace("merge", "join")]
    rows = {r.doc_id: tuple(r)[1:] for r in scan_licenses(docs_of(spark, texts)).collect()}
    assert rows[0] == rows[1] == (0, 0, None, None, "", "", 0.0)
    assert rows[2] == (2, 0, None, None, "", "", 0.0)
    assert rows[3] == (5, 2, 1, 3, "mit", "mit", 0.5)
    assert rows[4] == (11, 1, 6, 6, "apache", "apache,apache-2.0-notice", 0.75)
    assert rows[5][4:] == ("", "mit-text", 1.0)
    assert rows[6][4:] == ("", "", 0.0)  # one mandatory word differs
    assert scan_licenses(docs_of(spark, texts).limit(0)).count() == 0


def test_licenses_match_as_a_whole(spark):
    # The last condition is made up for the test.
    ban = "* Redistributions and use for commercial purposes are not permitted.\n"
    texts = [
        BSD, BSD.replace(CLAUSES, CLAUSES + NAMES), BSD.replace(CLAUSES, CLAUSES + ban), BSD[: len(BSD) // 2],
        f"// {BSD}\n{MIT}".replace("\n", "\n// "), "word " * 1_000_000 + BSD, BSD.replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "many " * 11),
    ]
    rows = {r.doc_id: (r.labels, r.score) for r in scan_licenses(docs_of(spark, texts)).collect()}
    assert rows == {
        0: ("bsd-2-clause-text", 1), 1: ("bsd-3-clause-text", 1), 2: ("", 0), 3: ("", 0),
        4: ("bsd-2-clause-text,mit-text", 1), 5: ("bsd-2-clause-text", 1), 6: ("", 0),
    }


def test_nearest_place_matches_a_plain_edit_matrix():
    import random

    random.seed(1)
    for _ in range(500):
        p = [random.randint(0, 3) for _ in range(random.randint(1, 9))]
        t = [random.randint(0, 3) for _ in range(random.randint(0, 14))]
        row = [0] * (len(t) + 1)
        for i, a in enumerate(p, 1):
            new = [i]
            for j, b in enumerate(t, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        assert best_match(p, t) == min((d, j) for j, d in enumerate(row))


def test_leaks_within_budget_are_found_and_no_others(spark):
    item = "one two three four five six seven eight nine ten"
    texts = [
        f"before {item} after",
        "ONE two, three four 5 six seven eight nine ten",
        "one two three x five six seven eight y ten",
        "one two x x x six seven eight nine ten",
        None,
        "",
        item + " " + item,
    ]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "one two")], "item_id long, text string")
    rows = {(r.doc_id, r.item_id): r.distance for r in find_leaks(docs_of(spark, texts), benchmark).collect()}
    assert rows == {(0, 7): 0, (1, 7): 1, (2, 7): 2, (6, 7): 0}
    assert find_leaks(docs_of(spark, texts), benchmark.limit(0)).count() == 0


def test_permutations_are_one_to_one():
    keyed = Permutation(b"key")
    for size in (1, 2, 10, 1000):
        values = [keyed.apply(v, size, "t") for v in range(size)]
        assert sorted(values) == list(range(size))
        assert [keyed.apply(v, size, "t", inverse=True) for v in values] == list(range(size))


def test_pseudonyms_keep_format_and_turn_back(spark):
    # All numbers, addresses and passwords here are made up for the test.
    texts = [
        None,
        "",
        "card 4111 1111 1111 1111, again 4111-1111-1111-1111, not 4111 1111 1111 1112",
        "call +1 (988) 555-2485 on 2024-02-29 or 31.12.1999, never on 2023-02-30",
        "from 70.123.182.155 or 999.1.1.1 by a.b7@mail.example.com password=ab12CD",
    ]
    done = pseudonymize(docs_of(spark, texts), b"key")
    rows = {r.doc_id: r for r in done.collect()}
    assert rows[0].text is None and rows[1].text == ""
    assert sorted(rows[2].kinds) == ["card", "card"] and "4111 1111 1111 1112" in rows[2].text
    first, second = re.findall(r"\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}", rows[2].text)[:2]
    digits = first.replace(" ", "")
    assert digits == second.replace("-", "") and luhn_digit(digits[:-1]) == digits[-1]
    assert rows[3].n_replaced == 3 and "2023-02-30" in rows[3].text
    assert rows[4].n_replaced == 3 and "999.1.1.1" in rows[4].text
    back = Pseudonymizer(b"key", inverse=True)
    assert all(back(rows[i].text)[0] == texts[i] for i in range(1, 5))


def test_toxicity_on_held_out_and_disguised_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, labels.filter(~held_out))
    scored = score_toxicity(docs, model).join(labels.filter(held_out), "doc_id")
    wrong = scored.filter((F.col("score") >= 0.5).cast("int") != F.col("toxic")).count()
    # A few texts are labelled toxic though none of their words is.
    assert wrong <= 0.02 * scored.count()
    # Misspelt on purpose, to hide the words from a word list.
    restored = model.characters.restore_text("you 1d10t , i d i o t and idiooooot")
    assert restored == "you idiot , idiot and idiot"
    plain, hidden, clean = model.score(pa.array(["stupid worthless idiot", "5tup1d w0rthless i d i o t", "the and"]))
    assert plain > 0.5 and hidden > 0.5 and clean < 0.5
    odd = score_toxicity(docs_of(spark, [None, "", "1" * 10000]), model).collect()
    assert all(0 <= r.score < 0.5 for r in odd)


def test_without_labels_nothing_is_toxic(spark):
    docs = docs_of(spark, ["a", None])
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 0.5 for r in score_toxicity(docs, model).collect())


def test_long_values_and_both_phone_forms_have_pseudonyms():
    # Made up for the test.
    one, other = Pseudonymizer(b"key"), Pseudonymizer(b"key", inverse=True)
    text = "password=" + "aB3-" * 25_000 + " call 988-555-2485 or +1 988-555-2485, not +100*1234567890"
    changed, kinds = one(text)
    assert kinds == ["password", "phone", "phone"] and len(changed) == len(text) and other(changed)[0] == text
    assert changed.split(" call ")[1].split(" or ")[0] == changed.split("+1 ")[1].split(",")[0]
    assert changed.endswith("+100*1234567890")


def test_long_disguised_runs_are_restored():
    model = CharacterModel(np.zeros(0, np.int64), np.zeros(0))
    assert model.restore_text("x " + "id10t" * 40 + " y").count("1") == 0
    assert len(model.restore_text("a1" * 50_000)) == 100_000
