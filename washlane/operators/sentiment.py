"""Sentiment of visit feedback in several languages, scored per visit and per store.

The terms are kept in a table: words, phrases and emoji with a weight. At each place
in a text the longest term counts, so "not good" is not also read as "good". A term
right after a negator that is not part of it counts the other way round.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that turn the term after them around.
NEGATORS = ("not", "no", "never", "tidak", "bukan", "nicht", "kein", "pas", "jamais")


def lexicon(terms: DataFrame) -> dict[str, int]:
    """Weight of each lower-case term; the table is kept by hand, so it does not grow with the visits."""
    return {r["term"]: r["weight"] for r in terms.groupBy(F.lower("term").alias("term")).agg(F.min("weight").alias("weight")).collect()}


def sentiment_score(text: Column, weights: dict[str, int]) -> Column:
    """Sum of the weights of the terms in ``text``; 0 for empty or NULL text."""
    def any_of(names) -> str:
        return "(?:" + "|".join(rf"\Q{name}\E" for name in sorted(names, key=len, reverse=True)) + ")"

    if not weights:
        return F.lit(0)
    words = [t for t in weights if re.search(r"\w", t)]
    patterns = [any_of(set(weights) - set(words))] if len(words) < len(weights) else []  # emoji may touch a word
    if words:
        patterns.append(rf"(?<!\w)(?:{any_of(words)}|{any_of(NEGATORS)} {any_of(words)})(?!\w)")
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " ")
    found = F.regexp_extract_all(plain, F.lit("(?U)" + "|".join(patterns)), F.lit(0))
    weight = F.create_map(*[F.lit(v) for item in weights.items() for v in item])
    return F.aggregate(found, F.lit(0), lambda total, term: total + F.coalesce(
        weight[term], -weight[F.regexp_replace(term, r"^\S+ ", "")]))


def sentiment_label(score: Column) -> Column:
    return F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")


def visit_sentiment(visit: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct visits with ``sentiment_score`` and ``sentiment`` (positive / neutral / negative).

    Many visits share a text, so each distinct text is scored once.
    """
    weights = lexicon(terms)
    texts = visit.where("feedback IS NOT NULL").select("feedback").distinct().withColumn(
        "sentiment_score", sentiment_score(F.col("feedback"), weights))
    scored = visit.select("visit_id", "store_id", "rating", "feedback").join(texts, "feedback", "left").select(
        "visit_id", "store_id", "rating", F.col("feedback").isNotNull().alias("has_feedback"),
        F.coalesce("sentiment_score", F.lit(0)).alias("sentiment_score")).distinct()
    return scored.withColumn("sentiment", sentiment_label(F.col("sentiment_score")))


def store_sentiment(visit: DataFrame, terms: DataFrame) -> DataFrame:
    """Per store: visits with feedback, counts and shares by sentiment, mean score and rating."""
    scored = visit_sentiment(visit, terms).where(F.col("store_id").isNotNull() & F.col("has_feedback"))
    per = scored.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(F.col("sentiment") == "positive", 1)).alias("positive"),
        F.count(F.when(F.col("sentiment") == "neutral", 1)).alias("neutral"),
        F.count(F.when(F.col("sentiment") == "negative", 1)).alias("negative"),
        F.avg("sentiment_score").alias("avg_score"),
        F.avg(F.when(F.col("rating").between(1, 5), F.col("rating"))).alias("avg_rating"))
    return per.select("store_id", "visits", "positive", "neutral", "negative",
                      (F.col("positive") / F.col("visits")).alias("positive_share"),
                      (F.col("negative") / F.col("visits")).alias("negative_share"), "avg_score", "avg_rating")
