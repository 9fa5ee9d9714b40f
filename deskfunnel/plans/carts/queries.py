"""Cart queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.plans.carts import categories, selling
from deskfunnel.sources import inputs
from deskfunnel.sources.warehouse import Warehouse


def cart_category_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored category lists as a table that can be joined by category."""
    lines = categories.cart_category_lines(inputs.stored_logs(spark, data_dir))
    return Warehouse.temporary(spark).publish("cart_category_lines", lines)


def category_kpis(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Compute funnel KPIs per product category."""
    return categories.category_kpis(inputs.stored_logs(spark, data_dir), funnel)


def approx_frequent_carts(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Return the category combinations that account for at least 1% of approvals."""
    return selling.approx_frequent_carts(inputs.stored_logs(spark, data_dir), funnel)


def cross_sell_rules(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Find categories that sell together in approved orders, as recommendations for agents."""
    return selling.cross_sell_rules(inputs.stored_logs(spark, data_dir), funnel)


def upsell_by_agent(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Count add-on additions and removals per agent, and sum the cart value added and removed."""
    return selling.upsell_by_agent(inputs.read_feed_entries(spark, data_dir), funnel)
