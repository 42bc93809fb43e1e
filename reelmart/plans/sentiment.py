"""Tag sentiment from a phrase lexicon, scored with built-in regular expressions.

Each distinct tag text is folded (Unicode form, case, white space) once, then the
number of positive and negative lexicon phrases it contains is counted with
``regexp_count`` inside the JVM. score = (positive - negative) / (positive +
negative), 0 when neither occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import folded_tag

# Phrases (in folded form) that signal a positive view of a movie.
POSITIVE = [
    "10/10", "amazing", "atmospheric", "beautiful", "best", "brilliant", "charming", "classic",
    "clever", "crème de la crème", "excellent", "favorite", "feel-good", "fun", "funny", "good",
    "great", "heartwarming", "lovely", "masterpiece", "moving", "must see", "rewatchable",
    "strong", "stunning", "thought-provoking", "underrated", "wonderful",
]

# Phrases (in folded form) that signal a negative view of a movie.
NEGATIVE = [
    "awful", "bad", "bleak", "boring", "drags", "dull", "mediocre", "meh", "mess", "naïve",
    "overrated", "plot holes", "pointless", "predictable", "so-so", "terrible", "too long",
    "uneven", "waste", "weak", "worst",
]


def _hits(text: Column, phrases: list[str]) -> Column:
    """Occurrences of any phrase as whole words (letters or digits on neither side)."""
    alternatives = "|".join(
        p.replace("\\", "\\\\").replace(".", "\\.").replace("/", "\\/").replace("-", "\\-") for p in phrases
    )
    pattern = rf"(?<![\p{{L}}\p{{N}}])(?:{alternatives})(?![\p{{L}}\p{{N}}])"
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def tag_sentiment(tags: DataFrame) -> DataFrame:
    """One row per distinct non-NULL tag text with its folded form, hits, score and label."""
    uses = tags.where(F.col("tags").isNotNull()).groupBy(F.col("tags").alias("tag")).agg(
        F.count(F.lit(1)).alias("use_count")
    )
    folded = uses.withColumn("folded", folded_tag(F.col("tag")))
    pos = _hits(F.col("folded"), POSITIVE)
    neg = _hits(F.col("folded"), NEGATIVE)
    scored = folded.withColumn("positive_hits", pos).withColumn("negative_hits", neg)
    total = F.col("positive_hits") + F.col("negative_hits")
    score = F.when(total > 0, (F.col("positive_hits") - F.col("negative_hits")) / total).otherwise(F.lit(0.0))
    label = F.when(score > 0, F.lit("positive")).when(score < 0, F.lit("negative")).otherwise(F.lit("neutral"))
    return scored.select(
        "tag", "folded", "use_count", "positive_hits", "negative_hits", score.alias("score"), label.alias("sentiment")
    )


def tag_sentiment_by_movie(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per tagged movie: tag uses, mean tag sentiment, share of positive uses, mean rating.

    Sentiment is scored once per distinct tag text and joined back to the tag rows;
    movie means come from a per-movie aggregate, so nothing is joined at rating grain.
    """
    scored = tag_sentiment(tags).select("tag", "score", "sentiment")
    uses = (
        tags.where(F.col("tags").isNotNull() & F.col("movie_id").isNotNull())
        .select("movie_id", F.col("tags").alias("tag"))
        .join(scored, "tag")
    )
    per_movie = uses.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("tag_uses"),
        F.avg("score").alias("mean_sentiment"),
        F.avg(F.when(F.col("sentiment") == "positive", 1.0).otherwise(0.0)).alias("positive_share"),
    )
    means = ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"))
    return per_movie.join(means, "movie_id", "left")
