"""Reports over the run log: runs, flows, expectations, drift and trends.

The log holds one row per event with a JSON ``details`` text. It is parsed once
per event with ``from_json`` against a schema of every path the reports read;
numbers are read as text and then strictly parsed, so a count written as a JSON
string still counts and truncated JSON yields nothing. All reports are plain
aggregates keyed by run (``origin.update_id``; a NULL run id is a group of its
own) and therefore idempotent under repeated events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions.parsing import parse_long, utc_date, whole_seconds_between

DETAILS_SCHEMA = (
    "update_progress struct<state: string>, "
    "flow_progress struct<status: string, error: struct<rule: string, record: string>, metrics: struct<num_output_rows: string>, "
    "data_quality: struct<dropped_records: string, "
    "expectations: array<struct<name: string, dataset: string, passed_records: string, failed_records: string>>>>"
)

INTERNAL_FLOW_PREFIX = "pipelines."


def parse_events(events: DataFrame) -> DataFrame:
    """Flatten the origin struct and parse ``details`` once."""
    d = F.from_json("details", DETAILS_SCHEMA)
    return events.select(
        "event_id",
        F.col("timestamp").alias("ts"),
        "event_type",
        "level",
        F.col("origin.pipeline_name").alias("pipeline_name"),
        F.col("origin.update_id").alias("update_id"),
        F.col("origin.flow_name").alias("flow_name"),
        "message",
        d.alias("d"),
    )


def _user_flow(col: str = "flow_name"):
    return F.col(col).isNotNull() & ~F.col(col).startswith(INTERNAL_FLOW_PREFIX)


def _ns_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` treating NULL as equal to NULL, keeping one key column."""
    r = right.withColumnRenamed(key, "__k")
    return left.join(r, left[key].eqNullSafe(r["__k"]), how).drop("__k")


def run_history(parsed: DataFrame) -> DataFrame:
    """One row per run from its ``update_progress`` events, newest first."""
    runs = parsed.filter(F.col("event_type") == "update_progress").groupBy("update_id").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.max(F.struct(F.col("ts"), F.col("d.update_progress.state").alias("state"))).alias("_last"),
    )
    return runs.select(
        "update_id", "started_at", "ended_at",
        whole_seconds_between("started_at", "ended_at").alias("duration_seconds"),
        F.col("_last.state").alias("final_state"),
    ).orderBy(F.col("started_at").desc())


def flow_progress(parsed: DataFrame) -> DataFrame:
    """Largest reported output and dropped counts per run and user table."""
    rows = parse_long(F.col("d.flow_progress.metrics.num_output_rows"))
    dropped = parse_long(F.col("d.flow_progress.data_quality.dropped_records"))
    return (
        parsed.filter((F.col("event_type") == "flow_progress") & rows.isNotNull() & _user_flow())
        .groupBy("update_id", F.col("flow_name").alias("table_name"))
        .agg(F.max(rows).alias("output_rows"), F.max(dropped).alias("dropped_records"))
        .orderBy(F.col("update_id").asc_nulls_first(), F.col("table_name").asc_nulls_first())
    )


def run_pipelines(parsed: DataFrame) -> DataFrame:
    """The job of each run: greatest ``origin.pipeline_name`` over its events."""
    return parsed.groupBy("update_id").agg(F.max("pipeline_name").alias("pipeline_name"))


def run_failures(parsed: DataFrame) -> DataFrame:
    """Failed runs with failure time, failed flow count and first error line."""
    failed = run_history(parsed).filter(F.col("final_state") == "FAILED").select(
        "update_id", F.col("ended_at").alias("failed_at"))
    per_run = parsed.groupBy("update_id").agg(
        F.max("pipeline_name").alias("pipeline_name"),
        F.count_distinct(F.when((F.col("event_type") == "flow_progress")
                                & (F.col("d.flow_progress.status") == "FAILED"), F.col("flow_name")))
        .alias("failed_flows"),
        F.min(F.when(F.col("level") == "ERROR", F.struct(F.col("ts"), F.col("message")))).alias("_err"),
    )
    return _ns_join(failed, per_run, "update_id", "left").select(
        "update_id", "pipeline_name", "failed_at",
        F.coalesce(F.col("failed_flows"), F.lit(0)).cast("bigint").alias("failed_flows"),
        F.substring_index(F.col("_err.message"), "\n", 1).alias("first_error"),
    )


def expectation_history(parsed: DataFrame) -> DataFrame:
    """Passed and failed records per run, dataset and expectation (max reported)."""
    exps = parsed.filter(F.col("event_type") == "flow_progress").select(
        "update_id", F.explode("d.flow_progress.data_quality.expectations").alias("e"))
    return exps.groupBy("update_id", F.col("e.dataset").alias("dataset"), F.col("e.name").alias("expectation")).agg(
        F.max(parse_long(F.col("e.passed_records"))).alias("passed_records"),
        F.max(parse_long(F.col("e.failed_records"))).alias("failed_records"),
    )


def batch_rule_counts(parsed: DataFrame) -> DataFrame:
    """Passed and failed records per run, dataset and rule, added up over the run's micro-batches."""
    rules = parsed.filter(F.col("event_type") == "flow_progress").select(
        "update_id", F.explode("d.flow_progress.data_quality.expectations").alias("e"))
    return rules.groupBy("update_id", F.col("e.dataset").alias("dataset"), F.col("e.name").alias("rule_name")).agg(
        F.sum(parse_long(F.col("e.passed_records"))).alias("passed_records"),
        F.sum(parse_long(F.col("e.failed_records"))).alias("failed_records"))


def table_outcomes(parsed: DataFrame) -> DataFrame:
    """Per run and table: its last status, the rule it failed on, and its rows if it was completed."""
    flow = F.col("d.flow_progress")
    last = F.max(F.struct("ts", flow["status"].alias("status"), flow["error"]["rule"].alias("rule"),
                          parse_long(flow["metrics"]["num_output_rows"]).alias("rows"))).alias("last")
    return parsed.filter((F.col("event_type") == "flow_progress") & _user_flow()).groupBy(
        "update_id", F.col("flow_name").alias("table_name")).agg(last).select(
        "update_id", "table_name", "last.status", F.col("last.rule").alias("failed_rule"), F.col("last.rows").alias("output_rows"))


def flow_durations(parsed: DataFrame) -> DataFrame:
    """How long each user flow of a run ran, and its last status."""
    flows = parsed.filter((F.col("event_type") == "flow_progress") & F.col("update_id").isNotNull() & _user_flow())
    agg = flows.groupBy("update_id", "flow_name").agg(
        F.min("ts").alias("first_at"),
        F.max("ts").alias("last_at"),
        F.max(F.struct(F.col("ts"), F.col("d.flow_progress.status").alias("s"))).alias("_last"),
    )
    return agg.select(
        "update_id", "flow_name", "first_at", "last_at",
        whole_seconds_between("first_at", "last_at").alias("duration_seconds"),
        F.col("_last.s").alias("final_status"),
    )


def completed_runs(parsed: DataFrame) -> DataFrame:
    """Completed runs with their job name."""
    done = run_history(parsed).filter(F.col("final_state") == "COMPLETED").drop("final_state")
    return _ns_join(done, run_pipelines(parsed), "update_id", "left")


def run_throughput(parsed: DataFrame) -> DataFrame:
    """Rows written per second for each completed run."""
    totals = flow_progress(parsed).groupBy("update_id").agg(F.sum("output_rows").alias("total"))
    runs = completed_runs(parsed)
    return _ns_join(runs, totals, "update_id", "left").select(
        "update_id",
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total_output_rows"),
        "duration_seconds",
        F.when(F.col("duration_seconds") != 0,
               F.coalesce(F.col("total"), F.lit(0)).cast("double") / F.col("duration_seconds"))
        .alias("rows_per_second"),
    )


def row_count_drift(parsed: DataFrame) -> DataFrame:
    """Output rows of each table against the job's previous completed run."""
    runs = completed_runs(parsed).select("update_id", "pipeline_name", "started_at")
    flows = _ns_join(flow_progress(parsed), runs, "update_id")
    w = Window.partitionBy("pipeline_name", "table_name").orderBy(
        F.col("started_at").asc_nulls_first(), F.col("update_id").asc_nulls_first())
    prev = F.lag("output_rows").over(w)
    return flows.select(
        "pipeline_name", "update_id", "table_name", "output_rows",
        prev.alias("previous_output_rows"),
    ).withColumn(
        "change_ratio",
        F.when(F.col("previous_output_rows") != 0,
               (F.col("output_rows") - F.col("previous_output_rows")).cast("double")
               / F.col("previous_output_rows")),
    )


def quality_trend(parsed: DataFrame) -> DataFrame:
    """Daily dropped records and output rows per job and table."""
    runs = _ns_join(run_history(parsed).select("update_id", "started_at"), run_pipelines(parsed), "update_id", "left")
    flows = _ns_join(flow_progress(parsed), runs, "update_id")
    agg = flows.groupBy("pipeline_name", utc_date("started_at").alias("day"), "table_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("output_rows").cast("bigint").alias("output_rows"),
        F.coalesce(F.sum("dropped_records"), F.lit(0)).cast("bigint").alias("dropped_records"),
    )
    denom = F.col("output_rows") + F.col("dropped_records")
    return agg.withColumn("drop_rate", F.when(denom != 0, F.col("dropped_records").cast("double") / denom))


def drop_rate_anomalies(trend: DataFrame, min_days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Days whose drop rate exceeds the table's mean by more than ``sigmas`` deviations."""
    rated = trend.filter(F.col("drop_rate").isNotNull())
    w = Window.partitionBy("pipeline_name", "table_name")
    stats = rated.select(
        "pipeline_name", "table_name", "day", "drop_rate",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("drop_rate").over(w).alias("mean_rate"),
        F.stddev_pop("drop_rate").over(w).alias("std_rate"),
    )
    return stats.filter(
        (F.col("_n") >= min_days) & (F.col("std_rate") > 0)
        & (F.col("drop_rate") > F.col("mean_rate") + F.lit(sigmas) * F.col("std_rate"))
    ).drop("_n")


def run_duration_model(parsed: DataFrame) -> DataFrame:
    """Least-squares line of run duration against rows written, per job."""
    runs = _ns_join(run_throughput(parsed), run_pipelines(parsed), "update_id", "left")
    x = F.col("total_output_rows").cast("double")
    y = F.col("duration_seconds").cast("double")
    agg = runs.groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
        (F.min(x) < F.max(x)).alias("x_varies"), (F.min(y) < F.max(y)).alias("y_varies"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"), F.covar_pop(x, y).alias("cxy"),
    )
    fit = (F.col("runs") >= 2) & F.col("x_varies")
    slope = F.when(fit, F.col("cxy") / F.col("vx"))
    return agg.select(
        "pipeline_name", "runs",
        F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercept"),
        slope.alias("slope"),
        F.when(fit & F.col("y_varies"), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def table_freshness(parsed: DataFrame, contracts: DataFrame) -> DataFrame:
    """How stale each contracted table is per pipeline, and its longest time without a refresh.

    A refresh is a completed run in which the table's own flow completed. A table that was
    never refreshed has one row with 0 refreshes.
    """
    flows = parsed.filter((F.col("event_type") == "flow_progress") & (F.col("d.flow_progress.status") == "COMPLETED"))
    refreshed = flows.select("update_id", F.col("flow_name").alias("table_name")).distinct()
    runs = _ns_join(refreshed, completed_runs(parsed).select("update_id", "pipeline_name", "ended_at"), "update_id")
    earlier = F.lag("ended_at").over(Window.partitionBy("table_name", "pipeline_name").orderBy("ended_at"))
    per_table = runs.withColumn("gap", whole_seconds_between(earlier, "ended_at")).groupBy(
        "table_name", "pipeline_name").agg(
        F.count(F.lit(1)).alias("refreshes"),
        F.max("ended_at").alias("last_refreshed_at"),
        F.max("gap").alias("longest_gap_seconds"),
    )
    # the time of the latest event is one row, joined on a constant key
    latest = parsed.agg(F.max("ts").alias("latest")).withColumn("_k", F.lit(1))
    return (
        contracts.select("table_name", "owner", "consumer").join(per_table, "table_name", "left")
        .withColumn("_k", F.lit(1)).join(F.broadcast(latest), "_k")
        .select("table_name", "pipeline_name", "owner", "consumer",
                F.coalesce("refreshes", F.lit(0)).cast("bigint").alias("refreshes"), "last_refreshed_at",
                whole_seconds_between("last_refreshed_at", "latest").alias("stale_seconds"), "longest_gap_seconds")
    )
