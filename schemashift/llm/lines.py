"""Fuzzy line deduplication across documents, in Spark SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemashift.llm.components import connected_components, linked_components, pairs_within, ranked, shared_buckets
from schemashift.llm.storage import written

# Words are told apart by numbers below this one when two lines are compared.
N_WORDS = 32000
# Lines with more places than this are very frequent.
FREQUENT = 16


def words_of(line: Column) -> Column:
    """Words and numbers of a line, without case and punctuation."""
    return F.array_remove(F.split(F.lower(line), r"[^\p{L}\p{M}\p{N}]+"), "")


def _word_hashes(words: Column) -> Column:
    """A hash per word that sorts by its length first: long words are rarer."""

    def hashed(word: Column) -> Column:
        length = F.least(F.length(word), F.lit(63)).cast("long")
        return F.shiftleft(length, 56).bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 8))

    return F.transform(words, hashed)


def _word_number(word_hash: Column) -> Column:
    """31 bits of a word's hash, the length still first: common words take little room in a file."""
    length = F.least(F.shiftright(word_hash, 56), F.lit(31))
    return (length * (1 << 26) + word_hash % (1 << 26)).cast("int")


def _buckets(words: Column, min_similarity: float, most_buckets: int | None) -> Column:
    """Buckets of a line: two lines that are similar enough share one.

    An edit changes one word and two pairs of neighbouring words at most. So
    if all pairs of a line are put in an order that holds for all lines, the
    first one that it shares with a similar line comes after no more pairs than
    the edits can change, in both lines. Below a similarity of 0.7, short lines
    may share no pair, and single words take their place.

    With `most_buckets`, a long line has fewer, and its link is missed if all of
    them are edited.
    """
    width = 2 if min_similarity >= 0.7 else 1
    size = F.size(words)

    def pair(word: Column, i: Column) -> Column:
        # Sorts by the length of both words. The last 26 bits tell apart pairs of the same sum.
        return (word.cast("long") + words[i]) * (1 << 26) + word % (1 << 26)

    pairs = F.transform(F.slice(words, 2, F.greatest(size - 1, F.lit(0))), pair)
    keys = pairs if width == 2 else words.cast("array<long>")
    changed = F.floor(size * F.lit(width * (1 - min_similarity)) + 1e-9).cast("int")
    n_buckets = F.least(changed + 1, F.lit(most_buckets)) if most_buckets else changed + 1
    first = F.slice(F.sort_array(F.array_distinct(keys), asc=False), 1, n_buckets)
    # One edited word leaves shorter lines less similar than is asked for, even
    # to the longest line that may be like them.
    longest = F.floor(size / F.lit(min_similarity) + 1e-9)
    return F.when((size >= width) & (longest * F.lit(1 - min_similarity) + 1e-9 >= 1), first)


def _shapes(lines: DataFrame) -> DataFrame:
    """Number of words of each different line, and 256 bits that tell which words it can have.

    An edit changes two of the bits at most.
    """
    word = F.col("word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(word, 2) % 64)
    bits = [F.bit_or(F.when(word % 4 == i, bit).otherwise(0)).alias(f"bits_{i}") for i in range(4)]
    shapes = lines.select("node", F.size("words").alias("size"), F.explode("words").alias("word"))
    shapes = shapes.groupBy("node", "size").agg(*bits)
    return shapes.select("node", F.struct("size", *(f"bits_{i}" for i in range(4))).alias("shape"))


def _lines(docs: DataFrame) -> DataFrame:
    """All lines that have a word: id, place, key and word numbers."""

    def shape(hashes: Column) -> Column:
        return F.struct(
            F.xxhash64(hashes).alias("line_key"),
            F.transform(hashes, _word_number).alias("words"),
        )

    lines = docs.filter("id is not null").select("id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    # One-element arrays bind the words and their hashes, which are then computed only once.
    hashes = F.transform(F.array(words_of(F.col("line"))), _word_hashes)
    return lines.select("id", "place", F.inline(F.transform(hashes, shape))).filter("size(words) > 0")


def _word_code(words: Column) -> Column:
    """One character per word number, so that edits of words are edits of characters."""
    # Four hexadecimal digits each, below the surrogates of UTF-16.
    digits = F.array_join(F.transform(words, lambda word: F.hex(word % N_WORDS + 4096)), "")
    return F.decode(F.unhex(digits), "UTF-16BE")


def _rare_words(entries: DataFrame, codes: DataFrame, min_similarity: float) -> DataFrame:
    """Entries of large buckets in finer ones, by their rarest words within the bucket.

    Lines that are similar share one of the words that come first, as edits
    cannot change them all.
    """
    words = F.explode(F.array_distinct(F.split("code", ""))).alias("word")
    words = written(entries.join(codes, "node").select("bucket", "node", words), "bucket-words")
    counts = written(words.groupBy("bucket", "word").agg(F.count("*").alias("n")), "bucket-word-counts")
    by_count = F.array_sort(F.collect_list(F.struct("n", "word"))).alias("by_count")
    by_count = words.join(counts, ["bucket", "word"]).groupBy("bucket", "node").agg(by_count)
    changed = F.floor(F.col("shape.size") * F.lit(1 - min_similarity) + 1e-9).cast("int")
    first = F.explode(F.slice("by_count", 1, changed + 1)).alias("first")
    finer = entries.join(by_count, ["bucket", "node"]).select("*", first).filter("first.n > 1")
    return written(
        finer.select(F.xxhash64("bucket", "first.word").alias("bucket"), "node", "shape", "component"), "finer-entries"
    )


def _similar_lines(lines: DataFrame, distinct: DataFrame, min_similarity: float, most_buckets: int | None) -> DataFrame:
    """Components (node, component) of distinct lines of similar wording."""
    # Of very frequent lines only the first place counts, so that no bucket is full of copies.
    frequent = written(distinct.filter(F.col("n") > FREQUENT).select("line_key", "first"), "frequent-lines")
    lines = lines.join(frequent, "line_key", "left").filter("first is null or (id = first.id and place = first.place)")
    lines = lines.select(F.col("line_key").alias("node"), "words")
    buckets = F.explode(_buckets(F.col("words"), min_similarity, most_buckets)).alias("bucket")
    shared = shared_buckets(lines.select(buckets, "node"))
    entries = written(shared.join(_shapes(lines), "node"), "entries")

    def codes(nodes: DataFrame) -> DataFrame:
        """The words of some lines, few enough to be moved."""
        words = lines.select("node", "words").join(nodes.select("node").distinct(), "node", "left_semi").distinct()
        return written(words.select("node", _word_code(F.col("words")).alias("code")), "line-codes")

    def edits(size: Column, other_size: Column) -> Column:
        return F.floor(F.greatest(size, other_size) * F.lit(1 - min_similarity) + 1e-9).cast("int")

    def fits(one: Column, two: Column) -> Column:
        allowed = edits(one["size"], two["size"])
        flipped = sum(F.bit_count(one[f"bits_{i}"].bitwiseXOR(two[f"bits_{i}"])) for i in range(4))
        return (F.abs(one["size"] - two["size"]) <= allowed) & (flipped <= 2 * allowed)

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = written(pairs, "candidates")
        code = codes(pairs.select(F.explode(F.array("hub", "node")).alias("node")))
        compared = pairs.join(code, "node").join(code.toDF("hub", "hub_code"), "hub")
        allowed = edits(F.length("code"), F.length("hub_code"))
        # -1 where more edits are needed.
        needed = F.call_function("levenshtein", F.col("code"), F.col("hub_code"), allowed)
        return compared.filter(needed >= 0).select("hub", "node")

    links = written(confirmed(pairs_within(entries.filter("not crowded").drop("crowded"), fits)), "links")
    crowded = entries.filter("crowded").drop("crowded")
    if crowded.isEmpty():
        return written(connected_components(links), "components")
    return linked_components(
        ranked(crowded), fits, confirmed, lambda large: _rare_words(large, codes(large), min_similarity), links
    )


def deduplicate_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_col: str = "n_removed_lines",
    most_buckets: int | None = None,
) -> DataFrame:
    """Remove lines that repeat an earlier line, exactly or nearly.

    Lines are compared without case and punctuation. Two are linked if word
    edits of at most 1 - `min_similarity` of the longer one turn one into the
    other, and every such link is found. Of each connected group the first line
    stays, by id of the document and place in it; all others go.

    `most_buckets` trades links for speed: candidates then share one of so many
    pairs of words. With 8, some similar lines of 20 words or more are missed.

    Returns all rows and columns of `docs` with the remaining text and
    `count_col`, the number of lines removed. Lines without a word stay. Rows
    with the same id count as one document. NULL texts, and texts of rows
    without an id, stay as they are.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    lines = written(_lines(narrow), "lines")
    # Each different line once, with its first place and count.
    first = F.min(F.struct("id", "place")).alias("first")
    distinct = written(lines.groupBy("line_key").agg(first, F.count("*").alias("n")), "distinct-lines")
    groups = _similar_lines(lines, distinct, min_similarity, most_buckets)
    # Where the first line of each group stands, for all lines that have others like them.
    members = distinct.join(groups.withColumnRenamed("node", "line_key"), "line_key", "left")
    members = members.filter("n > 1 or component is not null").select(
        "line_key", F.coalesce("component", "line_key").alias("component"), "first"
    )
    firsts = members.groupBy("component").agg(F.min("first").alias("kept"))
    # Written, so that Spark can split the places of a very frequent line.
    kept = written(members.join(firsts, "component").select("line_key", "kept"), "kept-lines")
    places = lines.select("id", "place", "line_key").join(kept, "line_key")
    removed = (
        places.filter((F.col("id") != F.col("kept.id")) | (F.col("place") != F.col("kept.place")))
        .groupBy(F.col("id").alias("_removed_id"))
        .agg(F.collect_set("place").alias("_removed"))
    )
    joined = docs.join(removed, docs[id_col] == F.col("_removed_id"), "left")
    all_lines = F.split(F.col(text_col), "\n")
    staying = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("_removed"))
    rest = F.array_join(
        F.transform(F.array(all_lines), lambda bound: F.transform(staying, lambda i: bound[i]))[0], "\n"
    )
    text = F.when(F.col("_removed").isNull(), F.col(text_col)).otherwise(rest)
    count = F.coalesce(F.size("_removed"), F.lit(0)).cast("long")
    return joined.withColumns({count_col: F.when(F.col("_removed").isNull(), 0).otherwise(count), text_col: text}).drop(
        "_removed_id", "_removed"
    )
