"""Text models that predict ratings and categories, with no limit on vocabulary size or number of classes."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    floor,
    greatest,
    inline_outer,
    isnotnull,
    least,
    lit,
    log,
    struct,
)

from cartlake.functions.text import bigrams, words
from cartlake.learning.holdout import is_held_out
from cartlake.operators.joins import null_safe_join
from cartlake.operators.picking import top_per_group
from cartlake.plans import bronze
from cartlake.reports.reviews import RATING_SCALE
from cartlake.sources.scratch import materialize, materialize_with_metrics

# Terms are hashed into this many features, which fixes the size of the rating model.
HASHED_TERMS = 2**18
# Smoothing prior: pseudo-products added per term, following the overall category distribution.
PRIOR_PRODUCTS = 3
# Target number of term weights summed per task, used to choose the partition count.
VOTES_PER_TASK = 2_000_000


def review_rating_model(products: DataFrame) -> DataFrame:
    """Predict the expected rating of each non-empty comment using naive Bayes on unigrams and bigrams."""
    with_comments = bronze.explode_reviews(products).filter(col("comment") != "")
    reviews = with_comments.select(
        "product_id",
        "review_no",
        col("product_rating").alias("rating"),
        is_held_out("product_id").alias("held_out"),
        words("comment").alias("terms"),
    ).withColumn("terms", concat("terms", bigrams("terms")))
    dataset = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASHED_TERMS, binary=True
    ).transform(reviews)
    train_df = dataset.filter(~col("held_out") & col("rating").between(*RATING_SCALE))

    min_rating, max_rating = RATING_SCALE
    expected = lit((min_rating + max_rating) / 2)
    if ratings := sorted(
        rating for (rating,) in train_df.select("rating").distinct().collect()
    ):
        model = NaiveBayes(labelCol="rating", smoothing=0.05).fit(train_df)
        dataset = model.transform(dataset).withColumn(
            "chances", vector_to_array("probability")
        )
        expected = sum(
            col("chances")[index] * rating for index, rating in enumerate(ratings)
        )
    predicted = least(greatest(expected, lit(min_rating)), lit(max_rating))
    return dataset.select(
        "product_id",
        "review_no",
        "rating",
        "held_out",
        predicted.alias("predicted_rating"),
    )


def product_category_model(products: DataFrame) -> DataFrame:
    """Return each product's actual category and the one predicted from its title, description and tags.

    Each distinct term adds weight to every category it is positively associated with, and the top-scoring category
    is predicted. The model has one row per term and is applied with a join. Products with no informative terms
    fall back to the most frequent category.
    """
    product_terms = products.select(
        col("id").alias("product_id"),
        "category",
        is_held_out("id").alias("held_out"),
        array_distinct(words(concat_ws(" ", "title", "description", "tags"))).alias(
            "terms"
        ),
    )
    product_terms = materialize(product_terms)
    train_df = product_terms.filter(~col("held_out") & isnotnull("category"))
    majority_class = (
        train_df.groupBy("category").count().orderBy(desc("count"), "category").first()
    )

    top_categories = top_per_group(
        _sum_category_scores(product_terms, _compute_term_weights(train_df)),
        ["product_id"],
        [desc("votes"), "choice"],
        1,
    )
    predicted = coalesce(
        "choice", lit(majority_class and majority_class.category)
    ).alias("predicted_category")
    return product_terms.join(top_categories, "product_id", "left").select(
        "product_id", "category", "held_out", predicted
    )


def _sum_category_scores(product_terms: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum term weights (`votes`) per product and candidate category (`choice`). Both are null for unweighted terms."""

    def explode_terms(products: DataFrame) -> DataFrame:
        return products.select("product_id", explode("terms").alias("term"))

    term_lookup = materialize(
        weights.groupBy("term").agg(
            collect_list(struct("category", "vote")).alias("ballot")
        )
    )
    term_counts = null_safe_join(
        explode_terms(product_terms).groupBy("term").count(),
        term_lookup,
        ["term"],
        "left",
    )
    (num_rows,) = term_counts.agg(
        F.sum(col("count") * coalesce(array_size("ballot"), lit(1)))
    ).first()
    num_partitions = max(
        product_terms.sparkSession.sparkContext.defaultParallelism,
        (num_rows or 0) // VOTES_PER_TASK + 1,
    )

    # Spark underestimates the exploded terms' size from their compressed arrays; an inner join would broadcast them.
    joined = null_safe_join(
        explode_terms(product_terms.repartition(num_partitions, "product_id")),
        term_lookup,
        ["term"],
        "left",
    )
    # If the lookup table is broadcast, the terms stay partitioned by product and Spark skips this second shuffle.
    exploded = joined.repartition(num_partitions, "product_id").select(
        "product_id", inline_outer("ballot")
    )
    return exploded.groupBy("product_id", col("category").alias("choice")).agg(
        F.sum("vote").alias("votes")
    )


def _compute_term_weights(train_df: DataFrame) -> DataFrame:
    """Weight each positively associated `term` and `category` by its contribution (`vote`) to the term's KL divergence."""
    counts = (
        train_df.select("category", explode("terms").alias("term"))
        .groupBy("term", "category")
        .count()
    )
    counts, metrics = materialize_with_metrics(counts, overall=F.sum("count"))
    term_totals, category_totals = (
        counts.groupBy(name).agg(F.sum("count").alias(f"of_{name}"))
        for name in ("term", "category")
    )
    counts = null_safe_join(
        null_safe_join(counts, term_totals, ["term"]), category_totals, ["category"]
    )
    prior = col("of_category") / (metrics["overall"] or 1)
    posterior = (col("count") + PRIOR_PRODUCTS * prior) / (
        col("of_term") + PRIOR_PRODUCTS
    )
    # Scale weights to integer millionths so that sums do not depend on aggregation order.
    weights = counts.select(
        "term",
        "category",
        floor(1e6 * posterior * log(posterior / prior)).alias("vote"),
    )
    return weights.filter("vote > 0")
