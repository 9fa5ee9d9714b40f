"""Association rule mining with a level-wise Apriori search (Agrawal and Srikant, 1994).

Spark's FP-growth cannot limit itemset size, so a few very large baskets can cause a combinatorial
explosion. This implementation groups identical baskets, prunes infrequent items first, and extends
only frequent itemsets. Candidates are aggregated map-side, so only their partial counts are
shuffled.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
)

from deskfunnel.sources.scratch import materialize


def mine_association_rules(
    baskets: DataFrame, min_support: float, min_confidence: float, max_antecedent: int
) -> DataFrame:
    """Mine `antecedent` -> `consequent` rules from baskets of sorted, distinct `items`.

    Each rule has `support`, `confidence`, `lift` and the count of `baskets` with all its items.
    """
    basket_counts = baskets.groupBy("items").agg(count("*").alias("baskets"))
    unique_baskets = materialize(
        basket_counts.withColumn("mix", monotonically_increasing_id()), "mixes"
    )
    total = unique_baskets.agg(F.sum("baskets")).first()[0] or 1
    frequent = _find_frequent_itemsets(
        unique_baskets, total, min_support, max_antecedent + 1
    )

    rules = (
        frequent.filter(size("itemset") > 1)
        .select("*", explode("itemset").alias("consequent"))
        .withColumn("antecedent", array_remove("itemset", col("consequent")))
    )
    item_counts = frequent.filter(size("itemset") == 1).select(
        get("itemset", 0), "baskets"
    )
    rule_counts = rules.join(
        frequent.toDF("antecedent", "with_antecedent"), "antecedent"
    ).join(item_counts.toDF("consequent", "with_consequent"), "consequent")
    confidence = col("baskets") / col("with_antecedent")
    return rule_counts.filter(confidence >= min_confidence).select(
        "antecedent",
        "consequent",
        "baskets",
        (col("baskets") / total).alias("support"),
        confidence.alias("confidence"),
        (confidence / (col("with_consequent") / total)).alias("lift"),
    )


def _find_frequent_itemsets(
    unique_baskets: DataFrame, total: int, min_support: float, max_size: int
) -> DataFrame:
    def count_frequent(candidates: DataFrame) -> DataFrame:
        counts = candidates.groupBy("itemset").agg(F.sum("baskets").alias("baskets"))
        return materialize(
            counts.filter(col("baskets") / total >= min_support), "itemsets"
        )

    basket_items = unique_baskets.select(
        "mix", "baskets", explode("items").alias("item")
    )
    basket_items = basket_items.withColumn("itemset", array("item"))
    levels = [count_frequent(basket_items)]
    pruned = (
        basket_items.join(levels[0], "itemset", "left_semi")
        .groupBy("mix", "baskets")
        .agg(sort_array(collect_list("item")).alias("rest"))
    )
    candidates = _extend_itemsets(pruned.withColumn("itemset", F.slice("rest", 1, 0)))
    while len(levels) < max_size:
        candidates = _extend_itemsets(candidates)
        levels.append(count_frequent(candidates))
        candidates = candidates.join(levels[-1], "itemset", "left_semi")
    return reduce(DataFrame.union, levels)


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Generate candidates by extending each itemset with each subsequent item in its basket."""
    return candidates.select("*", posexplode("rest").alias("index", "item")).select(
        concat("itemset", array("item")).alias("itemset"),
        F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
        "baskets",
    )
