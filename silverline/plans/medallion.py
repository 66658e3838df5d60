"""The medallion jobs: build, verify, refresh and log the nine main tables.

``MedallionJob.run`` builds, in order:

1. ``customers_bronze`` and ``orders_bronze`` (written once per run, which
   also fixes ``_ingested_at`` to one value per run);
2. both quarantine tables, then both silver tables, judged from the written
   bronze; the quarantine write carries the rule metrics (``observe``), counted
   before any filter. In mode ``fail`` a critical violation raises inside the
   silver write; by then the offending rows are in the run's quarantine, whose
   path the raised error names;
3. gold, only after both silver tables were written;
4. the change feed: new change files appended to ``customers_cdc_bronze`` and
   merged into the keyed state, from which ``customers_current`` is written;
   changes without a key or sequence are stored in ``customers_cdc_unusable``.

The run log gets the start and the end of each table as they happen. A table whose
inputs failed is skipped, all others are still built, and then the run fails.

Nothing is visible to readers until the whole run commits (see
:class:`silverline.sources.TableStore`), so a failed run leaves the previous
tables readable and unchanged. Tables that streams extend are committed as the list of
their folders, which later batches do not join. Stream checkpoints and state live in a state
generation folder; a full refresh simply starts a new generation.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from silverline.operators import checks as K
from silverline.operators import gold as G
from silverline.operators.cdc import unusable_changes
from silverline.operators.quality import (
    QualityFailure,
    action_for,
    first_violation,
    rejected_rows,
    silver_rows,
    violation_aggregates,
)
from silverline.operators.quality_reports import critical_violations
from silverline.plans.batch import ENTITIES, BatchPlan
from silverline.session import new_run_id
from silverline.sources.events import RunLog, expectations
from silverline.sources.raw import CsvFolder, SourceSet
from silverline.sources.tables import TableStore, list_children
from silverline.streaming.cdc import CdcIncremental
from silverline.streaming.landing import BRONZE, RESCUED, SILVER, LandingIngest

MEDALLION_TABLES = (
    "customers_bronze", "customers_silver", "customers_rejected",
    "orders_bronze", "orders_silver", "orders_rejected",
    "customer_order_summary", "customers_cdc_bronze", "customers_current",
)
# Change rows without a key or sequence, kept beside the nine tables for investigation.
UNUSABLE_CHANGES = "customers_cdc_unusable"
LANDING_TABLES = (BRONZE, SILVER, RESCUED)


@dataclass
class RunResult:
    run_id: str
    output_root: str
    tables: dict[str, str | tuple[str, list[str]]] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)
    dropped: dict[str, int] = field(default_factory=dict)
    rule_failures: dict[str, dict[str, int]] = field(default_factory=dict)
    judged_rows: dict[str, int] = field(default_factory=dict)
    failures: dict[str, Exception] = field(default_factory=dict)
    skipped: set[str] = field(default_factory=set)


class MedallionJob:
    """Bronze → silver / quarantine → gold plus the change feed, for one source set."""

    def __init__(self, spark: SparkSession, source_dir: str, output_root: str, mode: str = "drop",
                 run_log: RunLog | None = None, sources: CsvFolder | None = None):
        action_for("critical", mode)
        self.spark = spark
        self.source_dir = source_dir
        self.sources = sources or SourceSet(spark, source_dir)
        self.output_root = output_root.rstrip("/")
        self.store = TableStore(spark, self.output_root)
        self.mode = mode
        self.run_log = run_log

    # state generations -----------------------------------------------------------
    def generation(self, fresh: bool = False) -> str:
        """Folder of the current stream state; ``fresh`` starts a new generation."""
        base = f"{self.output_root}/state"
        gens = list_children(self.spark, base)
        if fresh or not gens:
            return f"{base}/{new_run_id()}"
        return f"{base}/{gens[-1]}"

    def cdc(self, generation: str) -> CdcIncremental:
        return CdcIncremental(self.spark, f"{generation}/cdc")

    def landing(self, generation: str) -> LandingIngest:
        return LandingIngest(self.spark, f"{generation}/landing")

    # the run -----------------------------------------------------------------------
    def run(self, run_id: str | None = None, full_refresh: bool = False,
            include_landing: bool = False) -> RunResult:
        result = RunResult(run_id or new_run_id(), self.output_root)
        log = self.run_log
        if log:
            log.state(result.run_id, "RUNNING")
        try:
            self._build(result, full_refresh, include_landing)
        except Exception as e:
            if log:
                log.state(result.run_id, "FAILED", "ERROR", str(e) if isinstance(e, QualityFailure) else f"{type(e).__name__}: {e}")
            raise
        if log:
            log.state(result.run_id, "COMPLETED")
        return result

    def _table(self, result: RunResult, name: str, reads: tuple[str, ...], make: Callable[[], DataFrame | tuple]) -> None:
        """Build one table of a run, unless a table that it reads is missing, and log how that went.

        ``make`` gives the rows to write, or a reference to files that are written already.
        """
        log = (lambda *a, **k: self.run_log.flow(result.run_id, name, *a, **k)) if self.run_log else (lambda *a, **k: None)
        if any(t in result.failures or t in result.skipped for t in reads):
            result.skipped.add(name)
            log("SKIPPED")
            return
        log("RUNNING")
        try:
            made = make()
            if isinstance(made, DataFrame):
                seen = Observation(f"{name}_{uuid.uuid4().hex}")
                result.tables[name] = self.store.write(name, made.observe(seen, F.count(F.lit(1)).alias("rows")), result.run_id)
                result.row_counts[name] = seen.get["rows"]
            else:
                result.tables[name] = made
                result.row_counts[name] = self.store.read_ref(made).count()
        except Exception as e:
            error = {"rule": e.rule_name, "record": e.record} if isinstance(e, QualityFailure) else {}
            result.failures[name] = e
            log("FAILED", str(e), error=error)
            return
        details: dict = {"metrics": {"num_output_rows": result.row_counts[name]}}
        entity = name.removesuffix("_silver")
        if name != entity and entity in ENTITIES:
            result.dropped[name] = result.row_counts[f"{entity}_bronze"] - result.row_counts[name]
            details["data_quality"] = {"dropped_records": result.dropped[name], "expectations": expectations(
                name, result.judged_rows.get(entity, 0), result.rule_failures.get(entity, {}))}
        log("COMPLETED", **details)

    def _build(self, result: RunResult, full_refresh: bool, include_landing: bool) -> None:
        plan = BatchPlan(self.spark, self.source_dir, self.mode, sources=self.sources)
        read = lambda table: self.store.read_ref(result.tables[table])
        started = F.lit(dt.datetime.now(dt.timezone.utc))
        for entity in ENTITIES:
            self._table(result, f"{entity}_bronze", (), lambda: plan.bronze(
                entity, keep_line=self.sources.keep_lines).withColumn("_ingested_at", started))
        for entity in ENTITIES:
            self._table(result, f"{entity}_rejected", (f"{entity}_bronze",), lambda: self._quarantine(result, plan, entity))
        for entity in ENTITIES:
            self._table(result, f"{entity}_silver", (f"{entity}_bronze",), lambda: self._silver(result, plan, entity))
        self._table(result, "customer_order_summary", ("customers_silver", "orders_silver"),
                    lambda: G.customer_order_summary(read("customers_silver"), read("orders_silver")))

        generation = self.generation(fresh=full_refresh)
        cdc = self.cdc(generation)

        def changes() -> str | DataFrame:
            base, glob = self.sources.stream_glob("customer_feed")
            cdc.run(glob, base, self.sources.feed_format)
            return cdc.changes.published() or cdc.bronze()

        self._table(result, "customers_cdc_bronze", (), changes)
        self._table(result, "customers_current", ("customers_cdc_bronze",), cdc.current)
        if include_landing:
            landing = self.landing(generation)

            def landed(table: str) -> tuple | DataFrame:
                if table == BRONZE:
                    base, glob = self.sources.stream_glob("landing_files")
                    landing.run(glob, base)
                path = landing.published(table)
                return (path, landing.public_columns()) if path else landing.table(table)

            for table in LANDING_TABLES:
                self._table(result, table, () if table == BRONZE else (BRONZE,), lambda: landed(table))
        if result.failures:
            raise next(iter(result.failures.values()))
        unusable = self.store.write(UNUSABLE_CHANGES, unusable_changes(read("customers_cdc_bronze")), result.run_id)
        self.store.commit(result.run_id, result.tables | {UNUSABLE_CHANGES: unusable})

    def _quarantine(self, result: RunResult, plan: BatchPlan, entity: str) -> str:
        """Write the quarantine table; the rules' violations are counted on the way, before any filter."""
        rules = plan.rules(entity)
        judged = plan.judged(entity, self.store.read_ref(result.tables[f"{entity}_bronze"]))
        seen = Observation(f"{entity}_rules_{uuid.uuid4().hex}")
        observed = judged.observe(seen, F.count(F.lit(1)).alias("__rows"), *violation_aggregates(rules))
        path = self.store.write(f"{entity}_rejected", rejected_rows(observed, ENTITIES[entity], rules), result.run_id)
        failed = dict(seen.get)
        result.judged_rows[entity] = failed.pop("__rows")
        result.rule_failures[entity] = failed
        return path

    def _silver(self, result: RunResult, plan: BatchPlan, entity: str) -> str:
        """Write the silver table; in mode ``fail``, a critical violation is reported with its rule and one record."""
        rules = plan.rules(entity)
        judged = plan.judged(entity, self.store.read_ref(result.tables[f"{entity}_bronze"]))
        try:
            return self.store.write(f"{entity}_silver", silver_rows(judged, rules, self.mode), result.run_id)
        except Exception as e:
            if self.mode == "fail":
                self._raise_quality_failure(entity, judged, rules, result.tables.get(f"{entity}_rejected"), e)
            raise

    def _raise_quality_failure(self, entity: str, judged: DataFrame, rules, quarantine: str | None,
                               cause: Exception) -> None:
        report = critical_violations(judged, rules, entity).collect()
        if not report:
            raise cause
        first = report[0]
        rule = next(r for r in rules.rules if r.name == first["rule_name"])
        raise QualityFailure(entity, rule.name, first_violation(judged, rules, rule), first["violations"],
                             quarantine) from cause

    # readers ------------------------------------------------------------------------------
    def tables(self, names=MEDALLION_TABLES) -> dict[str, DataFrame | None]:
        manifest = self.store.manifest()
        return K.resolve({t: (lambda ref=manifest.get(t): self.store.read_ref(ref)) for t in names})

    def row_count_frame(self, names=MEDALLION_TABLES) -> DataFrame:
        return K.row_counts(self.spark, self.tables(names))
