"""Words of guest reviews that go with low ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.dedup import drop_exact_copies_of_texts
from staylens.plans.snapshot import snapshot
from staylens.session import materialize

LOW_RATING = 4.5


def word_odds(reviews: DataFrame) -> DataFrame:
    """How much more often each word occurs in low reviews, from rows of ``comments`` and ``low``.

    Markup is dropped, words are runs of letters in lower case, and a word counts
    once per review.  ``log_odds`` compares the odds of holding the word, with half a review
    added to every count; ``z`` divides it by its standard error.
    """
    plain = F.regexp_replace("comments", "<[^>]*>", " ")
    words = F.array_distinct(F.transform(F.regexp_extract_all(plain, F.lit(r"\p{L}+"), F.lit(0)), F.lower))
    found = materialize(reviews.select("low", words.alias("words")))
    sizes = found.agg(F.count_if("low").alias("low"), F.count_if(~F.col("low")).alias("other")).first()
    counts = found.select("low", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("low").alias("n_low"), F.count_if(~F.col("low")).alias("n_other"))
    cells = [F.col("n_low") + 0.5, sizes.low - F.col("n_low") + 0.5, F.col("n_other") + 0.5, sizes.other - F.col("n_other") + 0.5]
    log_odds = F.log(cells[0] / cells[1]) - F.log(cells[2] / cells[3])
    return counts.select(
        "word", "n_low", "n_other", F.try_divide(100.0 * F.col("n_low"), F.lit(sizes.low)).alias("pct_low"),
        F.try_divide(100.0 * F.col("n_other"), F.lit(sizes.other)).alias("pct_other"), log_odds.alias("log_odds"),
        (log_odds / F.sqrt(sum(1 / c for c in cells))).alias("z"))


def low_rating_review_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that guests use more about listings rated below 4.5 than about others."""
    tables = snapshot(spark, tables_dir)
    rated = tables.master().where("review_scores_rating is not null").select(
        F.col("id").alias("listing_id"), (F.col("review_scores_rating") < LOW_RATING).alias("low"))
    reviews = drop_exact_copies_of_texts(tables.raw("reviews"), ["listing_id", "comments"])
    return word_odds(reviews.where("comments is not null").join(rated, "listing_id"))
