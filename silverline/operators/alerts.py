"""Alerts for table owners, derived from the run log and the published contracts.

Three kinds: ``run_failed`` (a run ended FAILED; each owner of a contracted
table that this job writes gets one), ``quarantine_growth`` (a quarantine
table's output grew by more than a threshold against the job's previous
completed run, or from nothing) and ``contract_table_empty`` / ``contract_table_failed``
(a run wrote no rows to, or failed the flow of, a table with a published
contract, which breaks its "at least one row" promise). Owners come from the
contracts; alerts for tables without a contract go to ``unassigned``.

Pushing is an append of the alert rows to an alert outbox table that a
notifier reads; the computation itself is a handful of aggregates and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.operators import runlog as R

ALERT_COLUMNS = ("alert_type", "update_id", "pipeline_name", "table_name", "owner", "raised_at", "detail")
UNASSIGNED = "unassigned"


def _owners(contracts: DataFrame) -> DataFrame:
    return contracts.select("table_name", "owner").distinct()


def _job_owners(parsed_events: DataFrame, owners: DataFrame) -> DataFrame:
    """(pipeline_name, owner): who owns a contracted table that the job has ever written."""
    written = parsed_events.filter(F.col("flow_name").isNotNull()).select(
        "pipeline_name", F.col("flow_name").alias("table_name")).distinct()
    return written.join(owners, "table_name").select("pipeline_name", "owner").distinct()


def quality_alerts(parsed_events: DataFrame, contracts: DataFrame, growth_threshold: float = 0.5) -> DataFrame:
    owners = _owners(contracts)
    failures = R.run_failures(parsed_events).select(
        F.lit("run_failed").alias("alert_type"), "update_id", "pipeline_name",
        F.lit(None).cast("string").alias("table_name"),
        F.col("failed_at").alias("raised_at"),
        F.concat(F.lit("run failed; "), F.col("failed_flows").cast("string"), F.lit(" failed flows; "),
                 F.coalesce(F.col("first_error"), F.lit("no error message"))).alias("detail"),
    ).join(_job_owners(parsed_events, owners), "pipeline_name", "left")
    drift = R.row_count_drift(parsed_events)
    runs = R.completed_runs(parsed_events).select("update_id", "ended_at")
    growth = (
        drift.filter(F.col("table_name").endswith("_rejected") & (
            (F.col("change_ratio") > growth_threshold)
            | ((F.col("previous_output_rows") == 0) & (F.col("output_rows") > 0))))
        .join(runs, "update_id", "left")
        .select(
            F.lit("quarantine_growth").alias("alert_type"), "update_id", "pipeline_name", "table_name",
            F.col("ended_at").alias("raised_at"),
            F.format_string("quarantine grew from %d to %d rows", "previous_output_rows", "output_rows")
            .alias("detail"),
        )
    )
    flows = R.flow_durations(parsed_events)
    outputs = R.flow_progress(parsed_events)
    contract_tables = contracts.select("table_name").distinct()
    written_at = flows.select("update_id", F.col("flow_name").alias("table_name"), "last_at")
    empty = (
        outputs.filter(F.col("output_rows") == 0).join(contract_tables, "table_name")
        .join(written_at, ["update_id", "table_name"], "left")
        .join(R.run_pipelines(parsed_events), "update_id", "left")
        .select(F.lit("contract_table_empty").alias("alert_type"), "update_id", "pipeline_name", "table_name",
                F.col("last_at").alias("raised_at"),
                F.lit("a contracted table was written with no rows").alias("detail"))
    )
    failed_flows = (
        flows.filter(F.col("final_status") == "FAILED")
        .join(contract_tables, F.col("flow_name") == F.col("table_name"))
        .join(R.run_pipelines(parsed_events), "update_id", "left")
        .select(F.lit("contract_table_failed").alias("alert_type"), "update_id", "pipeline_name", "table_name",
                F.col("last_at").alias("raised_at"),
                F.lit("the flow of a contracted table failed").alias("detail"))
    )
    of_tables = growth.unionByName(empty).unionByName(failed_flows)
    # a quarantine belongs to the owner of its silver table
    owned = F.regexp_replace(F.col("table_name"), "_rejected$", "_silver")
    of_tables = of_tables.join(owners.withColumnRenamed("table_name", "_t"), owned == F.col("_t"), "left").drop("_t")
    return failures.unionByName(of_tables).withColumn(
        "owner", F.coalesce("owner", F.lit(UNASSIGNED))).select(*ALERT_COLUMNS)


def contract_alerts(checks: DataFrame, contracts: DataFrame) -> DataFrame:
    """One ``contract_broken`` alert per failed check; ``checks`` has table_name, detail and passed."""
    return checks.where(~F.col("passed")).join(_owners(contracts), "table_name", "left").select(
        F.lit("contract_broken").alias("alert_type"), F.lit(None).cast("string").alias("update_id"),
        F.lit(None).cast("string").alias("pipeline_name"), "table_name",
        F.coalesce("owner", F.lit(UNASSIGNED)).alias("owner"), F.current_timestamp().alias("raised_at"), "detail")


def push_alerts(alerts: DataFrame, outbox_path: str) -> None:
    """Append alerts to the outbox table a notifier delivers from."""
    alerts.write.mode("append").parquet(outbox_path)
