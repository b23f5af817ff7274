"""Quality rules and a language-model-free quality score, in built-in Spark functions alone.

The score compares two multinomial distributions of hashed n-grams: that of
documents marked as good and that of the whole corpus. A document scores the
mean log-likelihood ratio of its n-grams, so long and short texts compare; below
a fixed threshold its n-grams are those the good documents avoid.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
PIECE = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"  # runs of letters and digits, and runs of signs
BUCKETS = 32_768
SMOOTHING = 1.0  # added to every bucket's count in both distributions
REPEAT_WINDOW = 8
LEAST_WORDS = 20
LEAST_QUALITY = -0.2  # ordinary prose scores about 0, texts full of signs or capitals below -0.8


def text_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; a NULL text is empty.

    ``n_repeat_words`` counts the words inside windows of eight words that occur
    more than once in the text. Windows are compared by 64-bit hashes, sorted
    with their places, so the work grows with n log n for the longest texts too.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    out = docs.withColumns({"_words": F.regexp_extract_all(body, F.lit(WORD), F.lit(0)), "_lines": lines})
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.translate(body, WHITE, "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")})
    out = out.withColumn("_windows", F.transform("_words", lambda w: F.xxhash64(w)))
    for width in (1, 2, 4):  # hashes of 2, 4 and then 8 words
        out = out.withColumn("_windows", F.zip_with("_windows", _from("_windows", 1 + width), _joined(width)))
    out = out.withColumn("_windows", F.slice("_windows", F.lit(1), F.greatest(F.size("_words") - REPEAT_WINDOW + 1, F.lit(0))))
    placed = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"),
                    F.sort_array(F.transform("_windows", lambda h, k: F.struct(h.alias("h"), k.alias("k")))))
    out = out.withColumn("_placed", placed)
    again = F.filter("_placed", lambda w, k: F.coalesce(F.get("_placed", k - 1)["h"] == w["h"], F.lit(False))
                     | F.coalesce(F.get("_placed", k + 1)["h"] == w["h"], F.lit(False)))
    out = out.withColumn("_again", F.sort_array(F.transform(again, lambda w: w["k"])))
    covered = F.aggregate("_again", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
                          lambda a, k: F.struct((a["n"] + F.least(F.lit(REPEAT_WINDOW), k - a["last"])).alias("n"),
                                                k.alias("last")), lambda a: a["n"])
    out = out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
    return out.drop("_words", "_lines", "_windows", "_placed", "_again")


def _with_ngrams(docs: DataFrame) -> DataFrame:
    """``docs`` plus the hashes of its pieces, and of each piece with the next one."""
    pieces = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(PIECE), F.lit(0))
    docs = docs.withColumn("_pieces", F.transform(pieces, lambda p: F.xxhash64(p)))
    return docs.withColumn("_pairs", F.zip_with("_pieces", _from("_pieces", 2), _joined(7)))


def _from(column: str, start: int) -> Column:
    return F.slice(column, F.lit(start), F.greatest(F.size(column), F.lit(1)))


def _joined(shift: int) -> Callable[[Column, Column], Column]:
    """A hash of two neighbours in order, where the last has none behind it."""
    return lambda a, b: F.shiftleft(a, shift).bitwiseXOR(F.coalesce(b, F.lit(0)))


def _bucket(ngram: Column) -> Column:
    return F.pmod(ngram, F.lit(BUCKETS)).cast("int")


def _bucket_counts(docs: DataFrame, name: str) -> DataFrame:
    """(bucket, ``name``): how many n-grams of ``docs`` fall into each bucket."""
    found = _with_ngrams(docs).select(F.explode(F.concat("_pieces", "_pairs")).alias("ngram"))
    return found.groupBy(_bucket(F.col("ngram")).alias("bucket")).agg(F.count(F.lit(1)).alias(name))


def bucket_weights(docs: DataFrame, trusted: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row with an array of ``BUCKETS`` log ratios: how the trusted documents use a bucket against all documents.

    ``trusted`` has the column ``key``. All of its documents are counted.
    """
    chosen = trusted.select(F.col(key).alias("_key")).distinct()
    # a shuffled join at any size: the ids grow with the corpus, and texts without one need not travel far
    good = docs.select(key, "text").join(chosen.hint("shuffle_hash"), F.col(key) == F.col("_key"))
    counts = _bucket_counts(docs.select("text"), "raw").join(_bucket_counts(good, "good"), "bucket", "left")
    full = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left")
    full = full.select("bucket", *[(F.coalesce(c, F.lit(0)) + SMOOTHING).alias(c) for c in ("good", "raw")])
    gathered = full.agg(F.sum("good").alias("all_good"), F.sum("raw").alias("all_raw"),
                        F.sort_array(F.collect_list(F.struct("bucket", "good", "raw"))).alias("counts"))
    return gathered.select(F.transform("counts", lambda c: F.log(c["good"] / F.col("all_good"))
                                       - F.log(c["raw"] / F.col("all_raw"))).alias("weights"))


def with_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` plus ``quality``: the mean log ratio of its n-grams, 0 for a text without any."""
    values = bucket_weights(docs, trusted, key).first()["weights"]
    # one text that the optimizer turns into one array constant
    weights = F.split(F.lit(",".join(f"{w:.5f}" for w in values)), ",").cast("array<double>")
    scored = _with_ngrams(docs)
    for ngrams in ("_pieces", "_pairs"):
        scored = scored.withColumn(f"_of{ngrams}", F.aggregate(ngrams, F.lit(0.0), lambda total, n: total + F.get(weights, _bucket(n))))
    mean = (F.col("_of_pieces") + F.col("_of_pairs")) / F.nullif(2 * F.size("_pieces"), F.lit(0))
    return scored.withColumn("quality", F.coalesce(mean, F.lit(0.0))).drop("_pieces", "_pairs", "_of_pieces", "_of_pairs")


def judged(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` plus the figures of ``text_rules``, ``quality``, ``base_failed`` and ``kept``.

    The rules refuse texts under ``LEAST_WORDS`` words or with more than 30 % of
    their words in repeated windows; of the others those from ``LEAST_QUALITY`` on stay.
    """
    out = with_quality(text_rules(docs), trusted)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= LEAST_QUALITY))
