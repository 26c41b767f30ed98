"""Documents to training sequences: low quality goes, then lines and documents
that fail the rules, then near copies; personal data is replaced, and what is
left is packed.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm import jobs, near_duplicates, packing, quality_model, quality_rules, surrogates
from featurelake.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on ``labels``, doesn't reject."""
    return quality_model.score_documents(docs, jobs.table(spark, sf_dir, "labels")).where("kept").select("doc.*")


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the line rules, without the lines that don't."""
    return quality_rules.clean_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.one_of_each(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    replaced = surrogates.replace_entities(F.col("text"), jobs.surrogate_key())
    packed = docs.select(F.struct("*").alias("doc"), replaced["text"].alias("new"))
    new = {"text": F.col("new"), "n_chars": F.length("new").cast("long")}
    return packed.select(*[new.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences that hold every token of the documents."""
    return packing.pack_documents(spark, docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", clean_lines),
    ("near duplicates", drop_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``. Each stage's result is written before the
    next one starts, so a failure costs one stage."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
