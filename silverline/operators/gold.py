"""Gold: per-customer order rollup, the customer order summary and its reports.

The rollup is aggregated *before* the join. That keeps the join input at one
row per customer however many orders a large account has (partial aggregation
absorbs the skew map-side), and lets adaptive execution pick a broadcast join
only when the measured rollup is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOTAL = "decimal(20,2)"
GOLD_COLUMNS = ("customer_id", "customer_name", "city", "region")


def order_rollup(orders_silver: DataFrame) -> DataFrame:
    """``order_count`` and exact ``total_amount`` per customer_id (orphans included)."""
    return orders_silver.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").cast(TOTAL).alias("total_amount"),
    )


def customer_order_summary(customers_silver: DataFrame, orders_silver: DataFrame) -> DataFrame:
    """One row per silver customer row with its order count and total.

    Only the approved columns are promoted: email, lineage and anything else
    added to silver later stay behind. Customers without orders get 0 and 0.00;
    orders of unknown customers do not appear.
    """
    return with_order_totals(customers_silver, order_rollup(orders_silver))


def with_order_totals(customers_silver: DataFrame, rollup: DataFrame) -> DataFrame:
    """The gold table from an order rollup that is already there."""
    return customers_silver.join(rollup, "customer_id", "left").select(
        *GOLD_COLUMNS, *filled_totals())


def filled_totals() -> list[Column]:
    """Order count and total of a row joined with a rollup: 0 and 0.00 without orders."""
    return [F.coalesce(F.col("order_count"), F.lit(0).cast("bigint")).alias("order_count"),
            F.coalesce(F.col("total_amount"), F.lit(0).cast(TOTAL)).alias("total_amount")]


def orphan_orders(orders_silver: DataFrame, customers_silver: DataFrame) -> DataFrame:
    """Silver orders whose customer_id matches no silver customer."""
    known = customers_silver.select("customer_id").distinct()
    return orders_silver.join(known, "customer_id", "left_anti").select(
        "order_id", "customer_id", "amount", "city"
    )


def customers_without_orders(customers_silver: DataFrame, orders_silver: DataFrame) -> DataFrame:
    """Silver customer rows whose id has no silver order.

    The order side is reduced to distinct ids first (a partial aggregate), so a
    customer with a large share of all orders is one row per task, not a skewed
    build side.
    """
    ordered = orders_silver.select("customer_id").distinct()
    return customers_silver.join(ordered, "customer_id", "left_anti").select(*GOLD_COLUMNS)


def region_summary(gold: DataFrame) -> DataFrame:
    """Gold totals per region."""
    return gold.groupBy("region").agg(
        F.count(F.lit(1)).alias("customer_rows"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("total_amount").cast("decimal(30,2)").alias("total_amount"),
    )


def top_customers(gold: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` gold rows with the largest totals, ranked 1..n.

    The limit is applied as a per-partition top-k before anything is gathered,
    so only ``n`` rows per task ever move; the rank is numbered on those.
    """
    order = [F.col("total_amount").desc(), F.col("customer_id").asc(), F.col("customer_name").asc_nulls_last()]
    top = gold.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id", "customer_name", "region", "order_count", "total_amount",
    )


def negative_totals(gold: DataFrame) -> DataFrame:
    """Gold rows with a negative total (refunds exceeding purchases)."""
    return gold.filter(F.col("total_amount") < 0).select(
        "customer_id", "customer_name", "region", "order_count", "total_amount"
    )
