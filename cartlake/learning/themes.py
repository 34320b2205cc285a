"""Extract recurring praise and complaint themes from review comments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    ceil,
    col,
    concat,
    desc,
    inline,
    lit,
    log,
    max_by,
    md5,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from cartlake.functions.text import split_clauses, words
from cartlake.operators.joins import null_safe_join
from cartlake.operators.picking import top_per_group
from cartlake.reports.reviews import HIGH_RATING, LOW_RATING, RATING_SCALE
from cartlake.sources.scratch import materialize

# English function words and intensifiers that say nothing about a product. Negations are not stop words.
STOP_WORDS = (
    "a an and are as at be been but by for from had has have i in is it its just my of on or quite rather really "
    "seems so that the this to very was were with"
).split()

# Lengths of the content-word n-grams used as theme keys.
KEY_PHRASE_LENGTHS = (1, 2, 3)

_SENTIMENT_GROUP_KEY = ["category", "sentiment"]


def review_themes(
    reviews: DataFrame,
    count: int = 5,
    minimum_reviews: int = 2,
    distinctive: bool = False,
) -> DataFrame:
    """Return the themes that best distinguish praise (rated 4 or 5) from complaints (1 or 2) in each category.

    Clauses of any length are grouped by `key_words`: one to three adjacent content words in any order, such as
    "disappointed" or "delivery poor". `theme` is their most common wording. `reviews` counts the reviews in the
    category and sentiment group that mention it, `share` is their fraction of the group, and `avg_rating` their mean.

    `strength` is the log-likelihood ratio between the two sentiments (Dunning, 1993), which is high only for phrases
    that are both frequent and specific to one. Ranking heavily penalises keys that cover little of their clauses, so
    complete phrases outrank their fragments. With `distinctive`, each group is instead compared with the same
    sentiment in all other categories, which surfaces category-specific themes and suppresses generic ones.
    """
    min_rating, max_rating = RATING_SCALE
    rating = col("product_rating")
    sentiment = when(rating.between(HIGH_RATING, max_rating), "praise").when(
        rating.between(min_rating, LOW_RATING), "complaint"
    )
    comments = materialize(
        reviews.filter(sentiment.isNotNull() & (col("comment") != ""))
        .groupBy("category", sentiment.alias("sentiment"), "comment")
        .agg(F.count("*").alias("reviews"), F.sum(rating).alias("points"))
    )

    # In both windows, each partition holds only one row per sentiment or per category.
    partition_col = "sentiment" if distinctive else "category"
    group_totals = comments.groupBy(*_SENTIMENT_GROUP_KEY).agg(
        F.sum("reviews").alias("on_side")
    )
    group_totals = group_totals.withColumn(
        "on_both_sides", F.sum("on_side").over(Window.partitionBy(partition_col))
    )
    mentions = _aggregate_mentions(comments).withColumn(
        "mentions", F.sum("reviews").over(Window.partitionBy(partition_col, "key"))
    )
    group_mentions, group_size, total_mentions, total_size = map(
        col, ("reviews", "on_side", "mentions", "on_both_sides")
    )
    strength = 2 * (
        _log_likelihood(group_mentions, group_size)
        + _log_likelihood(total_mentions - group_mentions, total_size - group_size)
        - _log_likelihood(total_mentions, total_size)
    )
    scored = (
        null_safe_join(mentions, group_totals, _SENTIMENT_GROUP_KEY)
        .withColumns(
            {
                "strength": strength,
                "share": group_mentions / group_size,
                "avg_rating": col("points") / group_mentions,
            }
        )
        .filter(
            (group_mentions >= minimum_reviews)
            & (col("share") >= total_mentions / total_size)
        )
    )
    order = [
        desc(col("strength") * col("coverage") ** 4),
        desc("reviews"),
        desc("coverage"),
        "key_words",
    ]
    deduplicated = top_per_group(scored, [*_SENTIMENT_GROUP_KEY, "clause"], order, 1)
    return top_per_group(deduplicated, _SENTIMENT_GROUP_KEY, order, count).select(
        *_SENTIMENT_GROUP_KEY,
        "rank",
        "theme",
        "key_words",
        "reviews",
        "share",
        "avg_rating",
        "strength",
    )


def _aggregate_mentions(comments: DataFrame) -> DataFrame:
    """Aggregate review count, rating sum, most common wording and coverage per category, sentiment and key."""
    stop_words_pattern = f"(?:(?:{'|'.join(STOP_WORDS)}) )*+"

    def parse_clause(clause: Column) -> Column:
        """Return the clause's hash, phrases and content words. A phrase is a content word with its leading stop words."""
        parts = (
            regexp_extract_all(clause, lit(rf"\G{stop_words_pattern}(\S+) "), group)
            for group in (0, 1)
        )
        return struct(
            xxhash64(clause).alias("clause"),
            next(parts).alias("phrases"),
            next(parts).alias("content"),
        )

    def extract_ngrams(length: int) -> Column:
        def build_ngram(_: Column, index: Column) -> Column:
            ngram = F.slice("content", index + 1, length)
            return struct(
                array_join(sort_array(ngram), " ").alias("key"),
                array_join(ngram, " ").alias("key_words"),
                trim(array_join(F.slice("phrases", index + 1, length), "")).alias(
                    "theme"
                ),
                ceil(1e6 * length / size("content")).alias("covered"),
            )

        return transform(F.slice("content", length, size("content")), build_ngram)

    clauses = transform(
        split_clauses("comment"),
        lambda clause: concat(array_join(words(clause), " "), lit(" ")),
    )
    mention_cols = [*_SENTIMENT_GROUP_KEY, "key"]
    comment_cols = ["comment_key", "reviews", "points"]
    # Count each key once per comment. Shuffle the comment's hash instead of its full text.
    per_comment = (
        comments.withColumn("comment_key", unhex(md5("comment")))
        .select(
            *_SENTIMENT_GROUP_KEY,
            *comment_cols,
            inline(transform(array_distinct(clauses), parse_clause)),
        )
        .select(
            *_SENTIMENT_GROUP_KEY,
            *comment_cols,
            "clause",
            inline(concat(*map(extract_ngrams, KEY_PHRASE_LENGTHS))),
        )
        .groupBy(*mention_cols, *comment_cols)
        .agg(F.max(struct("covered", "theme", "key_words", "clause")).alias("use"))
        .withColumn("millionths", col("use.covered") * col("reviews"))
    )
    sums = [F.sum(name).alias(name) for name in ("reviews", "points", "millionths")]
    top_wording = max_by("use", struct("millionths", "use")).alias("use")
    totals = (
        per_comment.groupBy(*mention_cols, "use")
        .agg(*sums)
        .groupBy(*mention_cols)
        .agg(top_wording, *sums)
    )
    return totals.selectExpr("*", "use.*", "millionths / 1e6 / reviews AS coverage")


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the log-likelihood of Bernoulli trials at their observed success rate."""
    return sum(
        when(n > 0, n * log(n / trials)).otherwise(0.0)
        for n in (successes, trials - successes)
    )
