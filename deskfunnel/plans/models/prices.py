"""Unit prices per category, estimated from cart totals because the log has no line-item prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count,
    exp,
    explode,
    lit,
    log,
    md5,
    sort_array,
    try_divide,
    unhex,
    zeroifnull,
)

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.functions.arithmetic import to_major_units
from deskfunnel.functions.carts import decode_id_list
from deskfunnel.functions.moves import is_approval
from deskfunnel.sources.scratch import materialize, staged, successive

NUM_ITERATIONS = 4


def category_price_model(logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Estimate each category's `unit_price` and `revenue`, and count its approved carts and items.

    All prices start equal. Each iteration scales a price by the ratio of actual to estimated value
    of the carts containing the category, giving most weight to the carts it dominates. Cart values
    are then allocated in proportion to these prices, so revenues sum to the value of all carts.

    Carts with identical items are pre-aggregated, so iteration cost does not grow with log size.
    """
    with staged(_build_cart_mix_lines(logs, funnel), "lines") as lines, successive(
        "prices"
    ) as checkpoint:
        priced_lines = lines.withColumn("unit_price", lit(1.0))
        for _ in range(NUM_ITERATIONS):
            priced_lines = lines.join(
                checkpoint(_update_unit_prices(priced_lines)), "category_id"
            )
        by_category = _with_estimates(priced_lines).groupBy("category_id", "unit_price")
        metrics = by_category.agg(
            F.sum("carts").alias("carts"),
            F.sum(col("carts") * col("pieces")).alias("items"),
            F.sum(col("value") * _category_value_share()).alias("revenue"),
        )
        columns = "category_id", "carts", "items", "unit_price", "revenue"
        return materialize(metrics.select(*columns), "prices")


def _build_cart_mix_lines(logs: DataFrame, funnel: Funnel) -> DataFrame:
    """Return each category's quantity (`pieces`) per `mix`, with the mix's cart count and value."""
    value = to_major_units(col("cart_total"), funnel)
    sorted_items = sort_array(decode_id_list(col("new_category_id"))).alias("items")
    by_mix = logs.filter(is_approval(funnel) & (value > 0)).groupBy(sorted_items)
    totals = by_mix.agg(
        count("*").alias("carts"),
        F.sum(value).alias("value"),
        avg(log(value)).alias("typical"),
    )
    mix_hash = unhex(md5(array_join("items", ","))).alias("mix")
    items = totals.select(mix_hash, "carts", "value", "typical", "items")
    items = items.withColumn("category_id", explode("items")).drop("items")
    return items.groupBy(*items.columns).agg(count("*").alias("pieces"))


def _update_unit_prices(priced_lines: DataFrame) -> DataFrame:
    weight = col("carts") * _category_value_share() ** 4
    log_error = try_divide(
        F.sum(weight * (col("typical") - log("estimate"))), F.sum(weight)
    )
    price = F.max("unit_price") * exp(zeroifnull(log_error))
    return (
        _with_estimates(priced_lines)
        .groupBy("category_id")
        .agg(price.alias("unit_price"))
    )


def _with_estimates(priced_lines: DataFrame) -> DataFrame:
    estimate = F.sum(col("pieces") * col("unit_price")).over(Window.partitionBy("mix"))
    return priced_lines.withColumn("estimate", estimate)


def _category_value_share() -> Column:
    return col("pieces") * col("unit_price") / col("estimate")
