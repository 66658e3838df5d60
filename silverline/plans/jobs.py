"""Job entry points over one source folder, each returning its report as a DataFrame.

Every job writes under a fresh folder inside the session's shared folder
(``spark.checkpoint.dir``), so runs never interfere; the returned frames read
what the job published.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators import alerts as A
from silverline.operators import checks as K
from silverline.operators import deliveries as D
from silverline.operators.quality import QualityFailure, first_violation, rejected_rows, silver_rows
from silverline.operators.quality_reports import critical_violations
from silverline.operators.runlog import flow_progress as flow_progress_report
from silverline.operators.runlog import parse_events, table_outcomes
from silverline.plans import catalog
from silverline.plans.batch import ENTITIES, BatchPlan
from silverline.plans.medallion import LANDING_TABLES, MEDALLION_TABLES, MedallionJob
from silverline.plans.repair import release_repaired
from silverline.session import new_run_id, scratch_dir
from silverline.sources.batches import RunFeed
from silverline.sources.events import RUN_EVENT_SCHEMA, RunLog
from silverline.sources.raw import INPUT_TABLES, CsvFolder, SourceSet
from silverline.sources.tables import TableStore
from silverline.streaming.cdc import CdcIncremental
from silverline.streaming.deliveries import GOLD, DeliveryIngest
from silverline.streaming.landing import SILVER
from silverline.streaming.monitors import daily_totals_stream
from silverline.streaming.monitors import run_monitor_stream as _run_monitor

# Contract table name → report that produces it.
CONTRACT_TABLES = {
    "customer_order_summary": catalog.customer_order_summary,
    "customers_silver": catalog.customers_silver,
    "orders_silver": catalog.orders_silver,
    "customers_current": catalog.cdc_current_state,
}
DEFAULT_RUN_ID = "update-0001"


class VerificationFailed(RuntimeError):
    """A verified run whose checks did not all pass; ``checks`` holds the rows."""

    def __init__(self, checks: DataFrame, failed: list[str]):
        self.checks = checks
        super().__init__("checks failed: " + ", ".join(failed))


# --- medallion runs ----------------------------------------------------------------------

def medallion_run(spark: SparkSession, source_dir: str, mode: str = "drop") -> DataFrame:
    """Build the nine main tables and report their row counts."""
    job = MedallionJob(spark, source_dir, scratch_dir(spark, "medallion"), mode)
    job.run()
    return job.row_count_frame()


def medallion_fail_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run in quality mode ``fail``; report the critical violations that stopped it.

    The run raises :class:`QualityFailure` (naming a rule and one record) and
    publishes nothing; the returned frame lists every critical rule with
    violations, per entity.
    """
    job = MedallionJob(spark, source_dir, scratch_dir(spark, "medallion-fail"), "fail")
    try:
        job.run()
    except QualityFailure:
        pass
    plan = BatchPlan(spark, source_dir, "fail")
    return critical_violations(plan.judged("customers"), plan.rules("customers"), "customers").unionByName(
        critical_violations(plan.judged("orders"), plan.rules("orders"), "orders"))


def enforce_entity(spark: SparkSession, source_dir: str, entity: str, output_root: str) -> None:
    """Write one entity's silver in mode ``fail``; raises on a critical violation."""
    plan = BatchPlan(spark, source_dir, "fail")
    judged = plan.judged(entity)
    rules = plan.rules(entity)
    store = TableStore(spark, output_root)
    try:
        path = store.write(f"{entity}_silver", silver_rows(judged, rules, "fail"), "enforce")
    except Exception as e:
        report = critical_violations(judged, rules, entity).collect()
        if not report:
            raise
        rule = next(r for r in rules.rules if r.name == report[0]["rule_name"])
        raise QualityFailure(entity, rule.name, first_violation(judged, rules, rule), report[0]["violations"]) from e
    store.commit("enforce", {f"{entity}_silver": path})


def expect_fail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders in mode ``fail``: the critical rules that fail the run, with counts."""
    try:
        enforce_entity(spark, source_dir, "orders", scratch_dir(spark, "expect-fail"))
    except QualityFailure:
        pass
    plan = BatchPlan(spark, source_dir, "fail")
    return critical_violations(plan.judged("orders"), plan.rules("orders"), "orders").select(
        "rule_name", "violations")


def health_checks_of(spark: SparkSession, job: MedallionJob) -> DataFrame:
    """Operational checks over the tables a medallion job has published."""
    return K.health_checks(spark, job.tables())


def health_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the medallion job, then its operational checks."""
    job = MedallionJob(spark, source_dir, scratch_dir(spark, "medallion"))
    job.run()
    return health_checks_of(spark, job)


def verified_run_checks(spark: SparkSession, job: MedallionJob) -> DataFrame:
    """Health checks, then (only if all pass) contract column and rule checks.

    Raises :class:`VerificationFailed` carrying the check rows when any failed.
    """
    health = health_checks_of(spark, job)
    rows = health.collect()
    result = spark.createDataFrame(rows, K.CHECK_SCHEMA)
    if all(r["passed"] for r in rows):
        contracts = K.load_contracts(job.sources.table("data_contracts"))
        tables = job.tables(tuple(c.table_name for c in contracts))
        result = result.unionByName(K.contract_checks(spark, contracts, tables))
        rows = result.collect()
        result = spark.createDataFrame(rows, K.CHECK_SCHEMA)
    failed = [f"{r['check']}:{r['subject']}" for r in rows if not r["passed"]]
    if failed:
        raise VerificationFailed(result, failed)
    return result


def verified_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Medallion run, health checks, then contract checks; the rows of the steps that ran."""
    job = MedallionJob(spark, source_dir, scratch_dir(spark, "verified"))
    job.run()
    try:
        return verified_run_checks(spark, job)
    except VerificationFailed as e:
        return e.checks


def csv_folder_run(spark: SparkSession, folder: str, rules: DataFrame) -> DataFrame:
    """Build the nine main tables from a folder of CSV files; rows and filled values per column."""
    job = MedallionJob(spark, folder, scratch_dir(spark, "csv-folder"), sources=CsvFolder(spark, folder, rules))
    job.run()
    return K.filled_columns(job.tables())


def guarded_publish(spark: SparkSession, source_dir: str, tolerance_percent: int = 20) -> DataFrame:
    """Publish each pipeline's last run whose row counts moved within the tolerance.

    Stores the row counts of every run, then the silver and quarantine tables of the runs that
    readers see, each row with its pipeline. Both become visible in one commit.
    """
    plan = BatchPlan(spark, source_dir)
    sources = plan.sources.table("run_sources")
    files = D.run_files(sources)
    runs = D.reading_runs(parse_events(plan.sources.table("run_events")), sources)
    judged = {e: plan.delivered(e) for e in ENTITIES}
    tables = tuple(f"{e}_{kind}" for e in ENTITIES for kind in ("silver", "rejected"))
    counts = D.guarded_counts(runs, files, D.rows_per_file({e: (judged[e], plan.rules(e)) for e in ENTITIES}),
                              tables, tolerance_percent)
    store, run_id = TableStore(spark, scratch_dir(spark, "guarded")), new_run_id()
    paths = {"run_row_counts": store.write("run_row_counts", counts, run_id)}
    counts = spark.read.parquet(paths["run_row_counts"])

    last = runs.where("next_update_id is null").select("update_id")
    visible = counts.join(last, "update_id", "left_semi").select(
        "pipeline_name", F.col("visible_update_id").alias("update_id")).distinct()
    read = visible.join(files, "update_id").select("pipeline_name", F.col("source_file").alias("_source_file"))
    for entity, rows in judged.items():
        rules = plan.rules(entity)
        for table, kept in ((f"{entity}_silver", silver_rows(rows, rules)),
                            (f"{entity}_rejected", rejected_rows(rows, ENTITIES[entity], rules))):
            paths[table] = store.write(table, kept.join(read, "_source_file"), run_id)
    store.commit(run_id, paths)
    return counts


def gold_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the changes of gold since each pipeline's previous run to a feed table, every run once."""
    plan = BatchPlan(spark, source_dir)
    sources = plan.sources.table("run_sources")
    runs = D.reading_runs(parse_events(plan.sources.table("run_events")), sources)
    customers, orders = (silver_rows(plan.delivered(e), plan.rules(e)) for e in ("customers", "orders"))
    feed = RunFeed(spark, scratch_dir(spark, "gold-changes"))
    feed.append(runs, D.gold_changes(runs, D.run_files(sources), customers, orders))
    return feed.read()


def delivery_withdrawal(spark: SparkSession, source_dir: str, files: Sequence[str] | None = None) -> DataFrame:
    """Take delivery files out of silver, quarantine and gold; the customers whose gold rows changed.

    Without ``files``, the last file (by name) of each entity is withdrawn.
    """
    sources = SourceSet(spark, source_dir)
    tables = ("customer_deliveries", "order_deliveries")
    job = DeliveryIngest(spark, scratch_dir(spark, "withdrawal"), sources.table("quality_rules"))
    job.run(*[sources.stream_glob(t)[1] for t in tables])
    before = job.table(GOLD)
    if files is None:
        last = [sources.table(t).agg(F.max("source_file")).first()[0] for t in tables]
        files = [f for f in last if f is not None]
    job.withdraw(files)
    return D.gold_differences(before, job.table(GOLD))


def quarantine_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the main tables, then release quarantined customers that the change feed can complete."""
    job = MedallionJob(spark, source_dir, scratch_dir(spark, "repair"))
    job.run()
    return release_repaired(job.store, BatchPlan(spark, source_dir).rules("customers"))


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """An incremental run, then a full refresh; row counts of all twelve tables."""
    job = MedallionJob(spark, source_dir, scratch_dir(spark, "refresh"))
    job.run(include_landing=True)
    job.run(full_refresh=True, include_landing=True)
    return job.row_count_frame(MEDALLION_TABLES + LANDING_TABLES)


def run_log(spark: SparkSession, source_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Run the medallion job with a run id and report its logged flow progress."""
    root = scratch_dir(spark, "run-log")
    log = RunLog(spark, f"{root}/run_log")
    MedallionJob(spark, source_dir, f"{root}/output", run_log=log).run(run_id)
    return flow_progress_report(parse_events(log.read())).filter(F.col("update_id") == run_id)


def failed_run_log(spark: SparkSession, source_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Run the medallion job in mode ``fail`` and report from its log how each table ended.

    A failed table comes with a broken critical rule; tables that read it were skipped.
    """
    root = scratch_dir(spark, "failed-run-log")
    log = RunLog(spark, f"{root}/run_log")
    try:
        MedallionJob(spark, source_dir, f"{root}/output", "fail", run_log=log).run(run_id)
    except QualityFailure:
        pass
    return table_outcomes(parse_events(log.read())).where(F.col("update_id") == run_id).drop("update_id")


# --- counts and contracts ----------------------------------------------------------------------

def _input_tables(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame | None]:
    src = SourceSet(spark, source_dir)
    return K.resolve({n: (lambda n=n: src.table(n)) for n in names})


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the seven input tables, in one job."""
    return K.row_counts(spark, _input_tables(spark, source_dir, INPUT_TABLES))


def default_expected_counts(spark: SparkSession, source_dir: str) -> dict[str, int | None]:
    """Expected figures for a source set: ``expected_counts.json`` beside the tables when present,
    else all input tables, of which only the two configuration tables have a known size, and a
    table that must not exist."""
    path = f"{source_dir.rstrip('/')}/expected_counts.json"
    try:
        rows = spark.read.text(path, wholetext=True).collect()
        return {k: int(v) for k, v in json.loads(rows[0][0]).items()}
    except Exception:
        return dict.fromkeys(INPUT_TABLES) | {"quality_rules": 6, "data_contracts": 4, "no_such_table": 0}


def expected_counts(spark: SparkSession, source_dir: str, expected: Mapping[str, int] | None = None) -> DataFrame:
    """Each table's row count against an exact expected figure."""
    expected = dict(expected) if expected is not None else default_expected_counts(spark, source_dir)
    return K.expected_counts(spark, _input_tables(spark, source_dir, list(expected)), expected)


def _contract_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame | None]:
    return K.resolve({name: (lambda fn=fn: fn(spark, source_dir)) for name, fn in CONTRACT_TABLES.items()})


def _contracts(spark: SparkSession, source_dir: str):
    return K.load_contracts(SourceSet(spark, source_dir).table("data_contracts"))


def contract_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract columns present in their tables (names only)."""
    return K.contract_columns(spark, _contracts(spark, source_dir), _contract_tables(spark, source_dir))


def contract_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract columns checked for presence, type and NULLs."""
    return K.contract_strict(spark, _contracts(spark, source_dir), _contract_tables(spark, source_dir))


def contract_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract rules run against their tables; each rule reads only the columns it names."""
    return K.contract_rules(spark, _contracts(spark, source_dir), _contract_tables(spark, source_dir))


def quality_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts for owners from the run log, and from contract columns and rules that do not hold now."""
    contracts, tables = _contracts(spark, source_dir), _contract_tables(spark, source_dir)
    columns = K.contract_columns(spark, contracts, tables).select(
        "table_name", F.concat(F.lit("missing column "), "column_name").alias("detail"), F.col("present").alias("passed"))
    rules = K.contract_rules(spark, contracts, tables).select(
        "table_name", F.concat(F.lit("broken rule: "), "description").alias("detail"),
        (F.col("status") == "passed").alias("passed"))
    return catalog.quality_alerts(spark, source_dir).unionByName(
        A.contract_alerts(columns.unionByName(rules), SourceSet(spark, source_dir).table("data_contracts")))


# --- streams -------------------------------------------------------------------------------------

def customers_cdc_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change feed streamed into a bronze table (fresh checkpoint)."""
    cdc = CdcIncremental(spark, scratch_dir(spark, "cdc"))
    base, glob = SourceSet(spark, source_dir).stream_glob("customer_feed")
    cdc.run(glob, base)
    return cdc.bronze()


def cdc_incremental_state(spark: SparkSession, feed_folder: str, state_dir: str) -> DataFrame:
    """Apply whatever change files arrived in ``feed_folder`` since the last run; the current table."""
    cdc = CdcIncremental(spark, state_dir)
    cdc.run(feed_folder)
    return cdc.current()


def landing_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily totals kept by a streaming aggregation over the landing silver stream."""
    job = catalog.landing_ingest(spark, source_dir)
    silver = spark.readStream.schema(job.stored_schema()).parquet(job.table_path(SILVER))
    return daily_totals_stream(spark, silver, f"{job.root}/daily_totals").table()


def run_monitor_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live run-state table maintained by streaming the run log."""
    base, glob = SourceSet(spark, source_dir).stream_glob("run_events")
    events = spark.readStream.schema(RUN_EVENT_SCHEMA).option("basePath", base).parquet(glob)
    return _run_monitor(spark, events, scratch_dir(spark, "run-monitor"))
