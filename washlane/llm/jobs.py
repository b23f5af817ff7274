"""Named corpus jobs: each reads the tables it needs and returns one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from washlane.llm import (alignment, backoff, decontamination, licenses, mixing, quality, repeats, search, simhash,
                          token_files, toxicity, url_rules, warc)
from washlane.session import job_folder

#: (action, host, path): what is allowed or blocked for a host with its subdomains and a start of the path.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block, and the rule that decided."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).drop("url")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat passages of benchmark items, and of which."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = decontamination.benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return hits.select("doc_id", F.col("_n_words").alias("n_words"), n_hit.alias("n_hit"),
                       F.size("_items").cast("long").alias("n_items"),
                       F.sha2(F.array_join(F.array_sort("_items"), ","), 256).alias("items_sha256"),
                       (F.size("_spans") > 0).alias("contaminated"))


def long_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat passages of 50 words from earlier documents, and what is left."""
    kept = repeats.without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule figures and quality score of each document, and whether it is kept."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")
    return quality.judged(read_table(spark, tables_dir, "documents").select("doc_id", "text"), trusted).drop("text")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences the documents name or quote."""
    return licenses.license_notices(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document, and whether it was kept from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, read_table(spark, tables_dir, "labels").select("doc_id", "toxic"))
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near duplicates it belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and the target of its source."""
    docs = mixing.with_sizes(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    mixed = mixing.mixed_copies(docs.select("doc_id", "source", "size"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files; where each lies among all ids, its length and checksum, read back."""
    folder = job_folder(spark, "token_files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder,
                                  token_files.tokenizer_path("word_bpe_49k.json"))
    return token_files.read_token_files(spark, folder).drop("ids")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives; what the records hold, read back."""
    folder = job_folder(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=50)


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of each document under an n-gram model; a seventh of them is kept from its training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return backoff.with_scores(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer line up in each document."""
    files = map(token_files.tokenizer_path, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.aligned_texts(read_table(spark, tables_dir, "documents"), *files)
