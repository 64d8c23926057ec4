"""Corpus jobs over a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.llm.chats import format_conversations
from schemashift.llm.leaks import find_leaks
from schemashift.llm.licenses import scan_licenses
from schemashift.llm.lines import deduplicate_lines
from schemashift.llm.neardups import near_duplicates
from schemashift.llm.negatives import hard_negatives
from schemashift.llm.packing import pack_documents
from schemashift.llm.pseudonyms import pseudonymize
from schemashift.llm.quality import apply_quality_rules
from schemashift.llm.search import search_documents
from schemashift.llm.setjoin import similar_texts
from schemashift.llm.subwords import count_tokens
from schemashift.llm.toxicity import fit_toxicity, score_toxicity

VOCABULARY = "byte_bpe_50k.json"
# Session setting that holds the key of pseudonyms; each key gives others.
PSEUDONYM_KEY = "spark.schemashift.pseudonymKey"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chance that a document is toxic, learnt from four fifths of the labels."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, labels.filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates(_table(spark, sf_dir, "documents"), width=4)


def shared_ngram_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents connected by links of 85 % common four-word shingles."""
    return similar_texts(_table(spark, sf_dir, "documents"), width=4, threshold=0.85)


def mined_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector.

    Every seventh vector gets a wrong label first, as in data labelled by hand.
    Components are rounded down to 1/256, so that scores are whole numbers.
    """
    vectors = _table(spark, sf_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    components = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    rows = vectors.filter(finite).select(F.col("vec_id").alias("id"), label.alias("label"), components.alias("vector"))
    return hard_negatives(rows, F.col("id") % 50 == 0)


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def unique_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without lines that repeat earlier ones."""
    rest = deduplicate_lines(_table(spark, sf_dir, "documents"))
    return rest.select("doc_id", "text", "n_removed_lines")


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License names and wording in every document."""
    return scan_licenses(_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and how exactly."""
    return find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def pseudonymous_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text with pseudonyms for personal values.

    Without a key in the session, each call makes up its own, which nobody can
    use to undo the pseudonyms. Set one to get the same pseudonyms again.
    """
    key = spark.conf.get(PSEUDONYM_KEY, secrets.token_hex(32)).encode()
    return pseudonymize(_table(spark, sf_dir, "documents"), key)


def training_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation that no longer one continues, ready for training."""
    return format_conversations(_table(spark, sf_dir, "conversations"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    counts = count_tokens(_table(spark, sf_dir, "documents"), vocabulary_path())
    return counts.withColumn("over_limit", counts.n_tokens > 1024)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures of every document and whether the rules keep it."""
    return apply_quality_rules(_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens, placed in sequences of at most 1,024."""
    return pack_documents(_table(spark, sf_dir, "documents"), vocabulary_path())
