"""Corpus jobs: each applies one operator of this package to a whole table and
returns its full result. All take ``(spark, data_dir)``.

Vocabulary files are read from the folder that the environment variable
``TOKENIZER_DIR`` names. Surrogates depend on ``SURROGATE_KEY``; set it to a
secret of your own before you publish a corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm import (benchmark_passages, chat, html_text, lexical_search, near_duplicates, packing, piece_codec,
                             quality_model, quality_rules, surrogates, token_counts, vector_search)
from featurelake.llm.tables import stored


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key() -> str:
    return os.environ.get("SURROGATE_KEY", "unset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of 2,048, 4,096 or 8,192 tokens."""
    return packing.pack_documents(spark, table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def formatted_chats(records: DataFrame) -> DataFrame:
    """Chat records (``conv_id``, ``record`` as JSON) as marked-up training
    text, beside digests of what that text gives when it is read back: its
    turns, and the text under its loss mask."""
    formatted = records.select("conv_id", chat.format_records(F.col("record")).alias("chat")).select("conv_id", "chat.*")
    read = formatted.select("*", chat.read_formatted(F.col("formatted"), F.col("learned")).alias("read"))
    turn = lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))
    return read.select(
        "conv_id", F.size("read.turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("read.turns", turn), ""), 256).alias("turns_sha256"),
        F.length("read.learned_text").cast("long").alias("loss_chars"),
        F.sha2("read.learned_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "layout", "fingerprint")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return table(spark, data_dir, "pages").select("page_id", "url", html_text.page_text(F.col("html")).alias("text"))


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    replaced = surrogates.replace_entities(F.col("text"), surrogate_key())
    return table(spark, data_dir, "documents").select("doc_id", replaced.alias("replaced")).select("doc_id", "replaced.*")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the piece vocabulary, by its scores."""
    count = token_counts.token_count(spark, F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return table(spark, data_dir, "documents").select("doc_id", count.alias("n_tokens"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality by both views and whether it is kept."""
    measured = stored(quality_model.measures(table(spark, data_dir, "documents"), "doc_id"), "quality-measures")
    scored = quality_model.judge(measured, quality_model.co_train(measured, table(spark, data_dir, "labels")))
    return scored.select("doc.doc_id", *[f"p_{view}" for view in quality_model.VIEWS], "quality", "kept")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar texts that every document belongs to."""
    return near_duplicates.classes(table(spark, data_dir, "documents")).select("doc_id", "class_id")


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: the number of its tokens and
    digests of ids and decoded text, to compare tokenizers by."""
    model = tokenizer_file("piece_bpe_32k.model")
    ids = table(spark, data_dir, "documents").select(
        "doc_id", piece_codec.piece_ids(spark, F.col("text"), model).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                      F.sha2(piece_codec.text_of_ids(spark, F.col("ids"), model), 256).alias("decoded_sha256"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and the verdict of the line rules."""
    judged = table(spark, data_dir, "documents").select("doc_id", quality_rules.judge(F.col("text")).alias("verdict"))
    return judged.select("doc_id", *[f"verdict.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return vector_search.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = benchmark_passages.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item's words best."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
