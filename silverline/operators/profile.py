"""Profiling and duplicate audits over raw and bronze rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from silverline.functions.region import region_of


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, exact distinct values and text lengths for every column.

    Every row is unpivoted into (table, column, value-as-text, length) pairs and
    counted per distinct value (a partial aggregate, so a value repeated in a
    third of the rows is one row per task), then summed per column; one shuffle
    of distinct pairs serves all columns of all tables. Lengths count characters
    and are NULL for non-text columns.
    """
    parts = []
    for name, df in tables.items():
        pairs = F.array(*[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"`{f.name}`").cast("string").alias("v"),
                (F.char_length(F.col(f"`{f.name}`")) if isinstance(f.dataType, StringType)
                 else F.lit(None).cast("int")).alias("len"),
            )
            for f in df.schema.fields
        ])
        parts.append(df.select(F.lit(name).alias("table_name"), F.inline(pairs)))
    values = reduce(DataFrame.unionByName, parts).groupBy("table_name", "column_name", "v").agg(
        F.count(F.lit(1)).alias("n"), F.min("len").alias("len"))
    stats = values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(F.lit(0))).alias("nulls"),
        F.count("v").alias("distinct_values"),
        F.min("len").alias("min_length"),
        F.max("len").alias("max_length"),
    )
    # every column gets a row, also for an empty table (the column list comes from the schemas)
    spark = next(iter(tables.values())).sparkSession
    listed = spark.createDataFrame(
        [(name, f.name) for name, df in tables.items() for f in df.schema.fields],
        "table_name string, column_name string")
    return listed.join(F.broadcast(stats), ["table_name", "column_name"], "left").select(
        "table_name", "column_name",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        F.col("min_length").cast("int").alias("min_length"),
        F.col("max_length").cast("int").alias("max_length"),
    )


def duplicate_keys(sources: Mapping[str, tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Ids found on two or more rows, with how many distinct versions they carry.

    ``sources`` maps entity → (bronze frame, id column, data columns). A version
    is a distinct combination of the data columns, NULL equal to NULL (compared
    as a struct, which groups NULLs together).
    """
    parts = []
    for entity, (df, id_col, data_cols) in sources.items():
        parts.append(
            df.filter(F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).alias("id"))
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct(F.struct(*[F.col(c) for c in data_cols])).alias("versions"))
            .filter(F.col("occurrences") >= 2)
            .select(F.lit(entity).alias("entity"), "id", "occurrences", F.col("versions").cast("bigint"))
        )
    return reduce(DataFrame.unionByName, parts)


def latest_per_key(df: DataFrame, key: str, order_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order_cols`` (as a partial aggregate)."""
    rest = [c for c in value_cols if c not in order_cols and c != key]
    w = F.max(F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in rest]))
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(w.alias("_w")).select(
        key, *[F.col(f"_w.{c}").alias(c) for c in value_cols if c != key])


def city_regions(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Region code per entity and distinct city value (NULL included), with row counts."""
    parts = [
        df.groupBy("city").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(entity).alias("entity"), "city", region_of("city").alias("region"), "row_count")
        for entity, df in inputs.items()
    ]
    return reduce(DataFrame.unionByName, parts)
