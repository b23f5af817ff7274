"""Prepare the documents for training: filter, thin out, clean, mix and tokenize them.

Each stage takes the documents that the one before it kept. Its result is written
as Parquet to the shared job folder before the next stage reads it, so a lost
executor costs at most a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from washlane.llm import decontamination, mixing, simhash, token_files, toxicity
from washlane.llm.jobs import read_table
from washlane.session import job_folder, stored


BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
ROWS_AT_ONCE = 2_000  # texts that Spark hands to a Python task together; its default suits short rows


def with_short_batches(spark: SparkSession) -> None:
    """Make the session pass fewer rows at once, so that long texts do not fill an executor's memory."""
    spark.conf.set(BATCH_SETTING, str(ROWS_AT_ONCE))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not read as toxic."""
    with_short_batches(spark)
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels").select("doc_id", "toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    with_short_batches(spark)
    return simhash.without_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of benchmark items."""
    with_short_batches(spark)
    return decontamination.without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out until each source has its share of the words."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents; returns where each document lies in them, read back."""
    with_short_batches(spark)
    folder = job_folder(spark, "token_files")
    token_files.write_token_files(docs, folder, token_files.tokenizer_path("word_bpe_49k.json"))
    return token_files.read_token_files(spark, folder).drop("ids")


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates), ("benchmark_passages", cut_benchmark_passages),
          ("source_mix", mix_sources), ("token_files", write_tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; the session's settings are as before afterwards."""
    docs, before = read_table(spark, sf_dir, "documents"), spark.conf.get(BATCH_SETTING)
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return docs
