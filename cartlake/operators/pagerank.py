"""PageRank over the item co-occurrence graph, without materializing its edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, explode, lit

from cartlake.operators.baskets import compute_item_totals, explode_baskets
from cartlake.operators.joins import join_on_id
from cartlake.session import cached
from cartlake.sources.scratch import materialize_with_metrics

_MAX_ITERATIONS = 200


def basket_pagerank(
    baskets: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each `item` with its `strength` (weighted degree) and PageRank `score`.

    The edge between two items is weighted by the number of baskets they share. With W the edge weights
    and D the strengths, the scores are D x, where x solves (D - damping W) x = (1 - damping) / n. The
    matrix is symmetric positive definite, so the conjugate gradient method converges in far fewer steps
    than power iteration. It stops when every residual is at most `tolerance` times the right-hand side,
    which bounds every score's relative error by `tolerance`.

    Multiplying by W does not require item pairs: each item's result is the sum of its baskets' totals
    minus its own contribution. Each iteration is therefore linear in the number of basket lines.
    """
    with cached(
        baskets.filter(array_size("items") > 1).repartition("basket_id")
    ) as multi_item_df:
        items_df, graph_metrics = materialize_with_metrics(
            compute_item_totals(multi_item_df),
            count=count("item"),
            strength=F.sum("strength"),
        )
        if not graph_metrics["count"]:
            return items_df.select("item", "strength", lit(0.0).alias("score"))

        # Initialize with the undamped solution (scores proportional to strength), whose residual is known.
        teleport_prob = (1 - damping) / graph_metrics["count"]
        strength = col("strength")
        residual = col("residual")
        direction = col("direction")
        state_df = items_df.withColumns(
            {
                "x": lit(1 / graph_metrics["strength"]),
                "residual": teleport_prob
                - strength * ((1 - damping) / graph_metrics["strength"]),
                "direction": lit(0.0),
            }
        )
        prev_sq_norm = float("inf")
        for _ in range(_MAX_ITERATIONS):
            sq_norm, max_residual = state_df.agg(
                F.sum(residual * residual / strength), F.max(F.abs(residual))
            ).first()
            if max_residual <= tolerance * teleport_prob:
                return state_df.select(
                    "item", "strength", (strength * col("x")).alias("score")
                )
            state_df = state_df.withColumn(
                "direction", residual / strength + direction * (sq_norm / prev_sq_norm)
            )
            matvec = strength * direction - damping * (
                col("basket_totals") - col("baskets") * direction
            )
            state_df, step_metrics = materialize_with_metrics(
                state_df.join(_sum_over_baskets(multi_item_df, state_df), "item")
                .withColumn("image", matvec)
                .drop("basket_totals"),
                curvature=F.sum(direction * col("image")),
            )
            step_size, prev_sq_norm = sq_norm / step_metrics["curvature"], sq_norm
            state_df = state_df.withColumns(
                {
                    "x": col("x") + direction * step_size,
                    "residual": residual - col("image") * step_size,
                }
            )
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {_MAX_ITERATIONS} steps"
    )


def _sum_over_baskets(baskets: DataFrame, state_df: DataFrame) -> DataFrame:
    """For each item, sum `direction` over all items in every basket that contains it."""
    directions_df = join_on_id(
        explode_baskets(baskets), state_df.select("item", "direction"), "item"
    )
    totals_df = baskets.join(
        directions_df.groupBy("basket_id").agg(F.sum("direction").alias("total")),
        "basket_id",
    )
    contribs_df = totals_df.select(
        explode("items").alias("item"), (col("copies") * col("total")).alias("share")
    )
    return contribs_df.groupBy("item").agg(F.sum("share").alias("basket_totals"))
