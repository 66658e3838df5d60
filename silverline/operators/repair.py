"""Quarantined customers whose missing values another table knows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.operators.cdc import KEY, VALUE_COLUMNS
from silverline.operators.quality import CUSTOMERS, RuleSet, judge, keep_condition, silver_rows


def repair_rejected(rejected: DataFrame, current: DataFrame, rules: RuleSet) -> tuple[DataFrame, DataFrame]:
    """(released rows in the shape of silver plus ``repaired_columns``, rows that stay as they are).

    Every NULL among the value columns takes the value that ``current`` (one row per customer)
    holds for the same id; empty and blank texts are values. The row is then judged again like a
    bronze row, and stays in quarantine, with its old values, if a rule still drops it.
    """
    known = current.select(KEY, *[F.col(c).alias(f"_known_{c}") for c in VALUE_COLUMNS])
    reasons = ("rejection_reason", "rejection_severity", "rule_version")
    beside = rejected.withColumn("_row", F.struct(*rejected.columns)).join(known, KEY, "left")
    named = [F.when(F.col(c).isNull() & F.col(f"_known_{c}").isNotNull(), F.lit(c)) for c in VALUE_COLUMNS]
    filled = beside.withColumn("repaired_columns", F.concat_ws(", ", *named)).withColumns(
        {c: F.coalesce(c, f"_known_{c}") for c in VALUE_COLUMNS}).drop(*reasons, *[f"_known_{c}" for c in VALUE_COLUMNS])
    judged = judge(filled, CUSTOMERS, rules)
    return silver_rows(judged, rules).drop("_row"), judged.where(~keep_condition(judged, rules, "drop")).select("_row.*")
