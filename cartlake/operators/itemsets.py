"""Level-wise frequent itemset mining."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    col,
    collect_list,
    explode,
    posexplode,
    sort_array,
    zeroifnull,
)

from cartlake.operators.baskets import explode_baskets
from cartlake.operators.joins import null_safe_join
from cartlake.sources.scratch import materialize, materialize_with_metrics


def find_frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return all sorted itemsets, including singletons, that occur in at least `min_support` baskets.

    An itemset is represented as a prefix and a last item. It can only be frequent if both subsets that
    omit one of its last two items are frequent (Zaki, 2000). After each level is counted, baskets are
    therefore pruned to the frequent items for each prefix, identical baskets are merged, and the next
    level's candidates are generated from the remaining items.

    MLlib's FP-growth overflows the executor's stack on a basket with a few hundred frequent items.
    """
    candidates_df = explode_baskets(baskets).withColumn(
        "prefix", array().cast("array<bigint>")
    )
    frequent_dfs = []
    while True:
        support_df = candidates_df.groupBy("prefix", "item").agg(
            F.sum("copies").alias("baskets")
        )
        frequent_dfs.append(
            materialize(support_df.filter(col("baskets") >= min_support))
        )
        pruned_df, metrics = materialize_with_metrics(
            _prune_infrequent(candidates_df, frequent_dfs[-1]),
            baskets=zeroifnull(F.sum("copies")),
        )
        if metrics["baskets"] < max(min_support, 1):
            itemsets_df = reduce(DataFrame.unionByName, frequent_dfs)
            return itemsets_df.select(
                array_append("prefix", col("item")).alias("items"), "baskets"
            )
        candidates_df = _extend_prefixes(pruned_df)


def _prune_infrequent(candidates_df: DataFrame, frequent_df: DataFrame) -> DataFrame:
    return (
        null_safe_join(candidates_df, frequent_df, ["prefix", "item"], "left_semi")
        .groupBy("basket_id", "copies", "prefix")
        .agg(sort_array(collect_list("item")).alias("items"))
        .filter(array_size("items") > 1)
        .groupBy("prefix", "items")
        .agg(F.min("basket_id").alias("basket_id"), F.sum("copies").alias("copies"))
    )


def _extend_prefixes(pruned_df: DataFrame) -> DataFrame:
    exploded_df = pruned_df.select("*", posexplode("items").alias("index", "added"))
    suffix_items = F.slice("items", col("index") + 2, array_size("items"))
    prefix = array_append("prefix", col("added"))
    return exploded_df.select(
        "basket_id",
        "copies",
        prefix.alias("prefix"),
        explode(suffix_items).alias("item"),
    )
