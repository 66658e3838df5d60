"""Statistical reports: quantiles, robust outliers and identity clusters.

None of these gathers a group's values in one place. Exact medians are read
off a per-key histogram of distinct values (a partial aggregate, so one key
holding a large share of all rows costs its number of *distinct* values, not
its rows), and identity clusters link each id to the smallest one with the same
attribute, never all pairs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions.parsing import trim_spaces
from silverline.operators.graph import connected_components


def approx_quantiles(df: DataFrame, key: str, value: str, quantiles=(0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate quantiles per key.

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna summary per key and
    task; each returned value occurs in the data and its rank is within
    ``n / accuracy`` of the requested rank.
    """
    q = F.percentile_approx(value, list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(key, "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def _with_median(histogram: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add the exact median of ``value`` per key to each row of a histogram with row counts in ``_rows``.

    For an even count it is the mean of the two middle values; NULL values have no rank.
    """
    whole = Window.partitionBy(key)
    running = whole.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked_rows = F.when(F.col(value).isNotNull(), F.col("_rows")).otherwise(F.lit(0))
    ranked = histogram.withColumns({"_upto": F.sum(ranked_rows).over(running), "_n": F.sum(ranked_rows).over(whole)})
    low = F.min(F.when(F.col("_upto") >= F.floor((F.col("_n") + 1) / 2), F.col(value))).over(whole)
    high = F.min(F.when(F.col("_upto") >= F.floor(F.col("_n") / 2) + 1, F.col(value))).over(whole)
    return ranked.withColumn(name, (low + high) / 2).drop("_upto", "_n")


def mad_outliers(df: DataFrame, key: str, value: str, min_rows: int = 10, k: float = 5.0) -> DataFrame:
    """Rows whose value lies more than ``k`` median absolute deviations from their key's median.

    Only keys with at least ``min_rows`` rows and a positive deviation count.
    Both medians come from a histogram of each key's distinct values, which
    also tells the outlying values. Rows meet those on key *and* value, so the
    rows of a key that holds much of the table are spread over many tasks.
    Arithmetic stays in exact decimals; the reported median and deviation are
    doubles.
    """
    histogram = (
        df.filter(F.col(key).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_total", F.sum("_rows").over(Window.partitionBy(key)))
        .filter(F.col("_total") >= min_rows)
    )
    centred = _with_median(histogram, key, value, "_m").withColumn("_dev", F.abs(F.col(value) - F.col("_m")))
    outlying = (
        _with_median(centred, key, "_dev", "_mad")
        .filter((F.col("_mad") > 0) & (F.col("_dev") > F.lit(Decimal(str(k))) * F.col("_mad")))
        .select(key, value, F.col("_m").cast("double").alias("median_amount"), F.col("_mad").cast("double").alias("mad"))
    )
    return df.join(outlying, [key, value])


def identity_edges(customers: DataFrame) -> DataFrame:
    """(customer_id, attribute) links: normalised email, or lower-cased name and city."""
    email = F.lower(trim_spaces("customer_email"))
    name_city = F.when(
        (F.col("customer_name") != F.lit("")) & F.col("city").isNotNull(),
        F.concat(F.lit("n\u0001"), F.lower("customer_name"), F.lit("\u0001"), F.lower("city")),
    )
    ids = customers.filter(F.col("customer_id").isNotNull())
    by_email = ids.select("customer_id", F.concat(F.lit("e\u0001"), email).alias("attr"))
    by_name = ids.select("customer_id", name_city.alias("attr"))
    return by_email.unionByName(by_name).filter(F.col("attr").isNotNull())


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Per customer id: the smallest id of its identity cluster and the cluster size."""
    ids = customers.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    attributes = identity_edges(customers).distinct()
    first = attributes.groupBy("attr").agg(F.min("customer_id").alias("first"))
    links = attributes.join(first, "attr").select("customer_id", "first")
    # every id also links to itself, so ids without any attribute form singletons
    labels = connected_components(links.union(ids.select("customer_id", "customer_id")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size")
