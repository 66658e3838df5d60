"""Reports over rule verdicts and quarantine tables.

Each report is a single aggregate over the judged (or quarantined) rows, so a
table is scanned once however many rules it has; the per-rule rows are made by
unpivoting that one aggregate row, never by one job per rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from silverline.operators.bronze import LINE_COLUMN
from silverline.operators.quality import (
    MODES,
    SEVERITIES,
    WARNING,
    Entity,
    Rule,
    RuleSet,
    action_for,
    judge,
    keep_condition,
    rejection_columns,
    violation,
    violation_aggregates,
    warned_condition,
)


def _unpivot_counts(agg_row_df: DataFrame, names: Sequence[str], value: str) -> DataFrame:
    """Turn a one-row frame of per-rule counts into (rule_name, value) rows."""
    pairs = F.array(*[F.struct(F.lit(n).alias("rule_name"), F.col(f"`{n}`").alias(value)) for n in names])
    return agg_row_df.select(F.inline(pairs))


def expectation_metrics(judged: DataFrame, rules: RuleSet, dataset: str) -> DataFrame:
    """Passed and failed rows per rule, over every judged (pre-filter) row."""
    if not rules.rules:
        return judged.sparkSession.createDataFrame(
            [], "dataset string, rule_name string, severity string, passed_records bigint, failed_records bigint")
    agg = judged.agg(F.count(F.lit(1)).alias("__total"), *violation_aggregates(rules))
    names = [r.name for r in rules.rules]
    sev = F.create_map(*[x for r in rules.rules for x in (F.lit(r.name), F.lit(r.severity))])
    per_rule = agg.select("__total", F.inline(F.array(*[
        F.struct(F.lit(n).alias("rule_name"), F.col(f"`{n}`").alias("failed_records")) for n in names
    ])))
    return per_rule.select(
        F.lit(dataset).alias("dataset"),
        "rule_name",
        F.element_at(sev, F.col("rule_name")).alias("severity"),
        (F.col("__total") - F.col("failed_records")).cast("bigint").alias("passed_records"),
        F.col("failed_records").cast("bigint").alias("failed_records"),
    )


def warning_violations(judged: DataFrame, rules: RuleSet) -> DataFrame:
    """Violations per warning rule; rows are kept, so this only counts."""
    warn = [r for r in rules.rules if r.severity == WARNING]
    if not warn:
        return judged.sparkSession.createDataFrame([], "rule_set string, rule_name string, violations bigint")
    agg = judged.agg(*violation_aggregates(rules, lambda r: r.severity == WARNING))
    return _unpivot_counts(agg, [r.name for r in warn], "violations").select(
        F.lit(rules.name).alias("rule_set"), "rule_name", F.col("violations").cast("bigint"))


def critical_violations(judged: DataFrame, rules: RuleSet, entity: str) -> DataFrame:
    """(entity, rule_name, violations) for critical rules with at least one violation."""
    crit = [r for r in rules.rules if action_for(r.severity, "fail") == "fail"]
    if not crit:
        return judged.sparkSession.createDataFrame([], "entity string, rule_name string, violations bigint")
    agg = judged.agg(*violation_aggregates(rules, lambda r: r in crit))
    return (
        _unpivot_counts(agg, [r.name for r in crit], "violations")
        .filter(F.col("violations") > 0)
        .select(F.lit(entity).alias("entity"), "rule_name", F.col("violations").cast("bigint"))
    )


def reconciliation(entity: str, bronze: DataFrame, silver_judged: DataFrame,
                   rejected: DataFrame, rules: RuleSet) -> DataFrame:
    """Bronze = silver + quarantine audit for one entity, with warned rows counted.

    Each figure is counted on its own table, so a row lost or doubled on the way
    shows. ``silver_judged`` is the silver table with its rule verdicts.
    """
    parts = (
        bronze.select(F.lit("b").alias("src"), F.lit(False).alias("warned")),
        silver_judged.select(F.lit("s").alias("src"), warned_condition(rules).alias("warned")),
        rejected.select(F.lit("r").alias("src"), F.lit(False).alias("warned")),
    )
    counts = reduce(DataFrame.unionByName, parts).agg(
        F.count_if(F.col("src") == "b").alias("bronze_rows"),
        F.count_if(F.col("src") == "s").alias("silver_rows"),
        F.count_if(F.col("src") == "r").alias("rejected_rows"),
        F.count_if((F.col("src") == "s") & F.col("warned")).alias("warned_rows"),
    )
    return counts.select(
        F.lit(entity).alias("entity"),
        F.col("bronze_rows").cast("bigint"), F.col("silver_rows").cast("bigint"),
        F.col("rejected_rows").cast("bigint"),
        (F.col("bronze_rows") - F.col("silver_rows")).cast("bigint").alias("dropped_rows"),
        F.col("warned_rows").cast("bigint"),
        ((F.col("silver_rows") + F.col("rejected_rows") == F.col("bronze_rows"))
         & (F.col("bronze_rows") - F.col("silver_rows") == F.col("rejected_rows"))).alias("balanced"),
    )


def tagged_rejections(quarantines: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """UNION ALL of quarantine tables as (entity, row_id, rejection_reason)."""
    parts = [
        df.select(F.lit(entity).alias("entity"), F.col(id_col).cast("bigint").alias("row_id"), "rejection_reason")
        for entity, (df, id_col) in quarantines.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def rejected_row_listing(quarantines: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Every quarantined row, sorted by entity then id (NULL ids first)."""
    return tagged_rejections(quarantines).orderBy(F.col("entity").asc(), F.col("row_id").asc_nulls_first())


def rejection_summary(quarantines: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Row count per entity and whole reason string; sorted entity, count desc."""
    counts = tagged_rejections(quarantines).groupBy("entity", "rejection_reason").agg(
        F.count(F.lit(1)).alias("row_count"))
    return counts.orderBy(F.col("entity").asc(), F.col("row_count").desc(),
                          F.col("rejection_reason").asc_nulls_first())


def severity_routing(rules_df: DataFrame, modes: Sequence[str] = MODES) -> DataFrame:
    """Action and quarantine flag for every rule under every mode.

    Unknown severities or modes raise before any data is read: the rules table
    is configuration and is validated on the driver first.
    """
    for m in modes:
        action_for("critical", m)
    severities = {r["severity"] for r in rules_df.select("severity").distinct().collect()}
    for s in severities:
        action_for(s, "drop")
    action = (
        F.when(F.col("severity") == "critical",
               F.when(F.col("mode") == "fail", F.lit("fail")).otherwise(F.lit("drop")))
        .when(F.col("severity") == "business_invalid", F.lit("drop"))
        .otherwise(F.lit("warn"))
    )
    return (
        rules_df.select("rule_set", "rule_name", "severity")
        .withColumn("mode", F.explode(F.array(*[F.lit(m) for m in modes])))
        .select("rule_set", "rule_name", "mode", action.alias("action"),
                F.col("severity").isin("critical", "business_invalid").alias("quarantined"))
    )


def rule_set_problems(spark: SparkSession, rules_df: DataFrame,
                      entity_schemas: Mapping[str, str]) -> DataFrame:
    """One row per problem in the rule sets; empty when they are sound.

    Problems: ``unknown_severity``, ``duplicate_name`` and ``duplicate_position``
    (one row per rule_key involved), ``unknown_rule_set`` and ``bad_condition``
    (the condition does not analyse as a boolean over the entity's bronze
    columns). Conditions are checked by planning them against an empty frame
    of the bronze schema, so no data is touched.
    """
    rows = [r.asDict() for r in rules_df.collect()]
    problems: list[tuple[str, str]] = []
    for r in rows:
        if r["severity"] not in SEVERITIES:
            problems.append((r["rule_key"], "unknown_severity"))
        if r["rule_set"] not in entity_schemas:
            problems.append((r["rule_key"], "unknown_rule_set"))
        else:
            empty = spark.createDataFrame([], entity_schemas[r["rule_set"]])
            try:
                # a filter refuses what only a whole table can answer, such as aggregates and windows
                condition = F.expr(r["condition"])
                dtype = empty.where(condition).select(condition.alias("c")).schema["c"].dataType.simpleString()
                if dtype != "boolean":
                    problems.append((r["rule_key"], "bad_condition"))
            except (AnalysisException, Exception):
                problems.append((r["rule_key"], "bad_condition"))
    for field, problem in (("rule_name", "duplicate_name"), ("position", "duplicate_position")):
        seen: dict[tuple, int] = {}
        for r in rows:
            key = (r["rule_set"], r[field])
            seen[key] = seen.get(key, 0) + 1
        for r in rows:
            if seen[(r["rule_set"], r[field])] > 1:
                problems.append((r["rule_key"], problem))
    return spark.createDataFrame(sorted(set(problems)), "rule_key string, problem string")


def rule_for(rules: RuleSet, name: str) -> Rule:
    for r in rules.rules:
        if r.name == name:
            return r
    raise KeyError(name)


def quarantine_by_source(entity: str, judged: DataFrame, rules: RuleSet, mode: str = "drop") -> DataFrame:
    """Per extract file: rows read, rows kept, rows quarantined and the quarantine rate.

    One aggregate over the judged rows, grouped by ``_source_file``; a delivery
    that is much worse than the others stands out without scanning twice.
    """
    failed, _ = rejection_columns(rules)
    agg = judged.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(keep_condition(judged, rules, mode)).alias("silver_rows"),
        F.count_if(failed).alias("rejected_rows"),
    )
    return agg.select(
        F.lit(entity).alias("entity"), "source_file", "bronze_rows", "silver_rows", "rejected_rows",
        (F.col("rejected_rows") / F.col("bronze_rows")).alias("rejected_share"),
    )


def rule_change_preview(bronze: DataFrame, entity: Entity, old: RuleSet, new: RuleSet) -> DataFrame:
    """Bronze rows whose rejection reason differs between two rule sets; NULL where a row is kept.

    ``bronze`` carries the extract line. Both rule sets are judged in one pass over the rows.
    """
    def reason(rules: RuleSet) -> Column:
        text = F.concat_ws(", ", *[F.when(violation(r), F.lit(r.name.upper())) for r in rules.quarantine_rules])
        return F.nullif(text, F.lit(""))

    rows = judge(bronze, entity, RuleSet(entity.name, ()))
    return rows.select(
        F.lit(entity.name).alias("entity"), F.col(entity.id_column).alias("row_id"),
        F.col("_source_file").alias("source_file"), F.col(LINE_COLUMN).alias("line_no"),
        reason(old).alias("old_reason"), reason(new).alias("new_reason"),
    ).where(~F.col("old_reason").eqNullSafe(F.col("new_reason")))
