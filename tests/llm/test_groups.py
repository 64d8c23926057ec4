"""Operators that compare documents, lines or conversations with each other."""

import random
from fractions import Fraction
from schemashift.llm import buckets, components
from schemashift.llm.chats import format_conversations
from schemashift.llm.components import connected_components, linked_components, ranked, shared_buckets
from schemashift.llm.lines import deduplicate_lines
from schemashift.llm.neardups import near_duplicates
from schemashift.llm.similarity import similar_pairs
from schemashift.llm.storage import written

TEXT = " ".join(f"w{i}" for i in range(60))


def test_components_take_the_smallest_node(spark):
    links = [(i, i + 1) for i in range(1, 12)] + [(40, 30), (30, 35), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 1 for i in range(1, 13)}, 30: 30, 35: 30, 40: 30}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_pair_of_a_bucket_is_compared(spark):
    # In bucket 1 only the two nodes that are elected last are similar. In
    # bucket 2, nodes 21 and 22 hang on hubs of their own and tie them together.
    rows = [(1, node, 10) for node in range(1, 13)] + [(2, node, 10) for node in range(20, 24)]
    entries = ranked(shared_buckets(spark.createDataFrame(rows, "bucket long, node long, shape long")))
    similar = "(least(hub, node), greatest(hub, node)) in ((1, 2), (20, 21), (21, 22), (22, 23))"
    found = linked_components(entries, lambda one, two: one == two, lambda pairs: pairs.filter(similar)).collect()
    assert {r.node: r.component for r in found} == {1: 1, 2: 1, 20: 20, 21: 20, 22: 20, 23: 20}


def test_near_duplicates_are_found_around_a_shared_passage(spark):
    passage = [f"p{i}" for i in range(880)]
    texts = {}
    for i in range(0, 60, 2):
        own = [f"t{i}-{k}" for k in range(120)]
        # Two texts share 83 % of their shingles, any others 78 %.
        texts[i] = " ".join(passage + own)
        texts[i + 1] = " ".join(passage + own[:30] + [f"t{i + 1}-{k}" for k in range(90)])
    rows = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), width=4).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in texts}


def test_texts_that_are_almost_similar_are_not_all_compared(spark, monkeypatch):
    compared = []

    def counted(pairs, *args):
        compared.append(pairs.count())
        return similar_pairs(pairs, *args)

    monkeypatch.setattr(buckets, "similar_pairs", counted)
    passage = " ".join(f"p{i}" for i in range(880))
    own = [" ".join(f"t{i}-{k}" for k in range(60)) for i in range(80)]
    # Each text shares all its shingles with others, but no more than 78 to 88 % with any one.
    texts = [f"{passage} {own[i]} | {own[i - i % 8 + (i + 3) % 8]}" for i in range(80)]
    texts += [f"{passage} {own[i]} {' '.join(f'u{i}-{k}' for k in range(90))}" for i in range(80)]
    sets = [{tuple(text.split()[k : k + 4]) for k in range(len(text.split()) - 3)} for text in texts]
    label = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if 100 * len(one & other) >= 80 * len(one | other) and label[a] != label[b]:
                label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=4).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(label))
    assert sum(compared) < 20 * len(texts)


def test_near_duplicates_match_a_plain_comparison(spark, data_root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and len(sets[a]) <= 1.25 * len(sets[b]) <= 1.5625 * len(sets[a])]
    pairs = [(a, b) for a, b in pairs if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_duplicates(docs, width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), label[i]) for i in sets}


def test_shingles_that_agree_in_half_of_their_hash_are_different(spark):
    rows = [(i, [(upper << 32) + low for upper in range(1, 11)]) for i, low in ((1, 5), (2, 6), (3, 5))]
    sets = spark.createDataFrame(rows, "id long, shingles array<long>")
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "hub long, node long")
    assert [tuple(r) for r in similar_pairs(pairs, sets, Fraction("0.8")).collect()] == [(1, 3)]


def test_near_duplicates_of_odd_rows(spark):
    rows = [
        (5, TEXT), (3, TEXT.upper()), (9, TEXT.replace("w30 ", "x ")), (1, None), (2, ""), (4, " \n"),
        (None, TEXT), (6, "one two"), (7, "one  two"), (5, TEXT), (8, "two one"),
    ]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    found = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs, width=4).collect()}
    assert found == {
        (5, 3, False), (3, 3, True), (9, 3, False), (1, 1, True), (2, 2, True), (4, 4, True),
        (None, None, True), (6, 6, True), (7, 6, False), (8, 8, True),
    }
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_lines_stay_once(spark):
    rows = [
        (1, "keep me\n\nKeep  me!"), (2, "other\n"), (3, None), (4, ""), (5, "OTHER\nnew line"), (None, "keep me"),
        (6, "--\n--"),
    ]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, place int")
    found = {r.doc_id: (r.text, r.n_removed_lines) for r in deduplicate_lines(docs).collect()}
    assert found == {
        1: ("keep me\n", 1), 2: ("other\n", 0), 3: (None, 0), 4: ("", 0), 5: ("new line", 1), None: ("keep me", 0),
        6: ("--\n--", 0),
    }
    assert deduplicate_lines(docs.limit(0)).count() == 0


def test_slightly_edited_lines_go_and_different_ones_stay(spark):
    random.seed(4)
    lines = [[f"w{random.randint(0, 5000)}" for _ in range(60)] for _ in range(200)]
    edited = [[*line[:30], "edited", *line[31:]] for line in lines]
    # Half of the words differ, so these are lines of their own.
    others = [line[:30] + [f"v{random.randint(0, 5000)}" for _ in range(30)] for line in lines]
    texts = [" ".join(line) for line in lines + edited + others]
    rows = deduplicate_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    removed = {r.doc_id for r in rows if r.n_removed_lines}
    assert removed == set(range(200, 400))


def test_one_edited_word_in_five_is_near(spark):
    texts = ["one two three four five", "one two other four five", "six seven eight nine", "six seven and eight nine"]
    texts += ["red green blue grey", "red green blue pink"]
    rows = deduplicate_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows if r.n_removed_lines} == {1, 3}


def test_lines_with_up_to_a_fifth_of_their_words_edited_go(spark):
    random.seed(5)
    texts, expected = [], set()
    for size in (10, 20, 60):
        for share in (0.1, 0.2, 0.3):
            for _ in range(40):
                line = [f"w{random.randint(0, 5000)}" for _ in range(size)]
                edited = list(line)
                for place in random.sample(range(size), round(size * share)):
                    edited[place] = f"v{random.randint(0, 5000)}"
                texts += [" ".join(line), " ".join(edited)]
                expected |= {len(texts) - 1} if share <= 0.2 else set()
    rows = deduplicate_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows if r.n_removed_lines} == expected


def long_lines_with_edited_long_words() -> list[str]:
    """Two lines that differ in their 12 longest words, of 80."""
    words = [f"w{i}" for i in range(80)]
    one, other = list(words), list(words)
    for place in range(0, 72, 6):
        one[place], other[place] = f"extraordinarily{place}", f"internationally{place}"
    return [" ".join(one), " ".join(other)]


def test_long_lines_are_near_whichever_words_are_edited(spark):
    docs = spark.createDataFrame(list(enumerate(long_lines_with_edited_long_words())), "doc_id long, text string")
    assert {r.doc_id: r.n_removed_lines for r in deduplicate_lines(docs).collect()} == {0: 0, 1: 1}


def test_snapshots_collapse_into_the_longest_conversation(spark):
    # Made-up chat turns.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    rows = [(c, n, *turns[n]) for c, size in ((1, 1), (2, 2), (3, 3), (4, 3)) for n in range(size)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "hey"), (5, 1, "assistant", "hey"), (None, 0, "user", "x")]
    rows += [(6, None, None, "<|im_end|>"), (6, 1, "user", None)]
    found = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    by_id = {r.conv_id: r for r in found.collect()}
    assert {i: (r.n_turns, r.n_copies) for i, r in by_id.items()} == {3: (3, 2), 5: (2, 1), 6: (2, 1)}
    assert by_id[5].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhey<|im_end|>\n"
    assert by_id[6].text == "<|im_start|>unknown\n< |im_end|><|im_end|>\n<|im_start|>user\n<|im_end|>\n"


def test_crowded_buckets_are_cut_by_their_rare_words(spark, monkeypatch):
    monkeypatch.setattr(components, "CUT_NODES", 4)
    monkeypatch.setattr(components, "FEW_NODES", 4)
    random.seed(6)
    # All lines have one bucket, that of their longest words.
    lines = [["extraordinarily", "international", *(f"w{random.randint(0, 5000)}" for _ in range(10))] for _ in range(30)]
    texts = [" ".join(line) for line in lines] + [" ".join([*line[:6], "edited", *line[7:]]) for line in lines]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = deduplicate_lines(docs, most_buckets=1).collect()
    assert {r.doc_id for r in rows if r.n_removed_lines} == set(range(30, 60))


def test_entries_are_copied_only_in_buckets_that_no_cut_made_small(spark):
    # Of every bucket, one entry and the number of all.
    rows = [(1, 65), (2, 1000), (3, components.CUT_NODES), (4, components.CUT_NODES + 1)]
    dealt = components._dealt(spark.createDataFrame(rows, "bucket long, places long"))
    assert sorted((r.bucket, r.deal) for r in dealt.collect()) == [(1, 0), (2, 0), (3, 0), (4, 0), (4, 1)]


def test_words_of_lines_that_only_share_a_phrase_are_not_moved(spark, monkeypatch):
    moved = []

    def counted(df, name):
        df = written(df, name)
        if name == "line-codes":
            moved.append(df.count())
        return df

    monkeypatch.setattr("schemashift.llm.lines.written", counted)
    random.seed(7)
    texts = [" ".join(["extraordinarily", "international", *(f"w{random.randint(0, 5000)}" for _ in range(18))]) for _ in range(40)]
    texts.append(texts[0].replace("international", "national"))
    rows = deduplicate_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows if r.n_removed_lines} == {40}
    assert moved == [2]
