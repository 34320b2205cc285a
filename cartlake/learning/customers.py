"""Customer segmentation and repeat purchase prediction."""

from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
)

from cartlake.functions.dates import SECONDS_PER_DAY, seconds_between
from cartlake.functions.money import from_cents
from cartlake.learning.holdout import is_held_out
from cartlake.reports.measures import (
    cents_to_amounts,
    compute_buyer_totals,
    cart_totals_with_order_times,
)
from cartlake.sources.scratch import materialize_with_metrics

DEFAULT_CUT_OFF = datetime(2025, 10, 1, tzinfo=timezone.utc)
# k-means converges to a local optimum, so retry with a new seed while the unexplained variance ratio exceeds this.
MAX_VARIANCE_RATIO = 0.3
KMEANS_INITIALISATIONS = 5


def _log_scale(value: Column) -> Column:
    return log1p(greatest(value, lit(0)))


def _assemble_features(df: DataFrame, features: list[Column]) -> DataFrame:
    columns = {f"_feature_{index}": feature for index, feature in enumerate(features)}
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(
        df.withColumns(columns)
    )


def customer_segments(fact_orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster buyers by the standardised logarithms of carts, units and net. Segment 1 has the lowest mean spend."""
    log_features = {name: _log_scale(col(name)) for name in ("carts", "units", "net")}
    buyers, stats = materialize_with_metrics(
        cents_to_amounts(compute_buyer_totals(fact_orders)),
        buyers=count("user_id"),
        **{f"mean_{name}": avg(feature) for name, feature in log_features.items()},
        **{
            f"spread_{name}": stddev_pop(feature)
            for name, feature in log_features.items()
        },
    )
    scaled_features = [
        (feature - stats[f"mean_{name}"]) / stats[f"spread_{name}"]
        for name, feature in log_features.items()
        if stats[f"spread_{name}"]
    ]
    if not scaled_features:
        return buyers.withColumn("segment", lit(1))

    points = _assemble_features(buyers, scaled_features)
    clustered = _fit_kmeans(
        points, num_segments, variance=stats["buyers"] * len(scaled_features)
    ).transform(points)
    mean_spend = clustered.groupBy("prediction").agg(avg("net").alias("net")).collect()
    sorted_clusters = [
        row.prediction for row in sorted(mean_spend, key=lambda row: row.net)
    ]
    segment = array_position(lit(sorted_clusters), col("prediction")).cast("int")
    return clustered.select(*buyers.columns, segment.alias("segment"))


def _fit_kmeans(points: DataFrame, num_clusters: int, variance: float) -> KMeansModel:
    def get_sort_key(model: KMeansModel) -> tuple[int, float]:
        return (
            num_clusters - sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    models = []
    for seed in range(KMEANS_INITIALISATIONS):
        models.append(KMeans(k=num_clusters, seed=seed, tol=0.01).fit(points))
        if get_sort_key(models[-1]) <= (0, MAX_VARIANCE_RATIO * variance):
            break
    return min(models, key=get_sort_key)


def repeat_purchase_model(
    fact_orders: DataFrame, cart_dates: DataFrame, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Predict the probability that each buyer seen before the cut-off buys again at or after it.

    Uses logistic regression on frequency, spend, recency and tenure, all measured before the cut-off.
    """
    cut_off_col = lit(cut_off)
    is_prior = col("ordered_at") < cut_off_col
    prior_time = when(is_prior, col("ordered_at"))
    history = (
        cart_totals_with_order_times(fact_orders, cart_dates)
        .groupBy("user_id")
        .agg(
            count_if(is_prior).alias("prior_carts"),
            bool_or(~is_prior).alias("bought_again"),
            F.sum(when(is_prior, col("net_cents"))).alias("prior_cents"),
            F.min(prior_time).alias("first_at"),
            F.max(prior_time).alias("last_at"),
        )
    )
    label = col("bought_again").cast("double")
    buyers, train_stats = materialize_with_metrics(
        history.filter(col("prior_carts") > 0).withColumn(
            "held_out", is_held_out("user_id")
        ),
        rate=avg(when(~col("held_out"), label)),
    )
    output_columns = ["user_id", "prior_carts", "bought_again", "held_out"]
    if train_stats["rate"] in (None, 0.0, 1.0):
        return buyers.select(
            *output_columns,
            coalesce(lit(train_stats["rate"]), lit(0.5)).alias("probability"),
        )

    days_since = [
        seconds_between(column, cut_off_col) / SECONDS_PER_DAY
        for column in ("last_at", "first_at")
    ]
    features = [log("prior_carts"), _log_scale(from_cents("prior_cents")), *days_since]
    train_set = _assemble_features(
        buyers.filter("NOT held_out").withColumn("label", label), features
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_set)
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        weight * value for weight, value in zip(weights, features)
    )
    return buyers.select(
        *output_columns, (1 / (1 + exp(-log_odds))).alias("probability")
    )
