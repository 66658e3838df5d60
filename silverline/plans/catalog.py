"""Named tables and reports over one source folder.

Every function takes ``(spark, source_dir)`` and returns a DataFrame, so each
table of the medallion model and each report can be produced on its own, on
the same plans the jobs write. ``source_dir`` holds the raw inputs as parquet
tables (see :class:`silverline.sources.SourceSet`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators import alerts as A
from silverline.operators import cdc as C
from silverline.operators import deliveries as D
from silverline.operators import gold as G
from silverline.operators import landing as L
from silverline.operators import profile as P
from silverline.operators import quality_reports as QR
from silverline.operators import runlog as R
from silverline.operators import stats as S
from silverline.operators.bronze import LINE_COLUMN, feed_bronze
from silverline.plans.batch import BRONZE_SCHEMAS, ENTITIES, BatchPlan
from silverline.session import scratch_dir, shared_dir
from silverline.sources.raw import SourceSet
from silverline.streaming.landing import BRONZE, RESCUED, SILVER, LandingIngest

# Default as-of point for the point-in-time customer view (a sequence number).
DEFAULT_AS_OF_SEQUENCE = 173568960000000


def _plan(spark: SparkSession, source_dir: str, mode: str = "drop") -> BatchPlan:
    return BatchPlan(spark, source_dir, mode)


# --- bronze, standardized, silver, quarantine ---------------------------------

def customers_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer extract rows typed against the customer schema, with lineage."""
    return _plan(spark, source_dir).customers_bronze()


def orders_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order extract rows typed against the order schema, with lineage."""
    return _plan(spark, source_dir).orders_bronze()


def standardize_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze customers with names and cities trimmed of spaces."""
    p = _plan(spark, source_dir)
    return p.entity("customers").standardize(p.customers_bronze()).drop("_ingested_at")


def derive_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region code per distinct city of trimmed customers and untrimmed orders."""
    p = _plan(spark, source_dir)
    customers = p.entity("customers").standardize(p.customers_bronze())
    return P.city_regions({"customers": customers, "orders": p.orders_bronze()})


def customers_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated customers (mode drop)."""
    return _plan(spark, source_dir).silver("customers")


def orders_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated orders (mode drop)."""
    return _plan(spark, source_dir).silver("orders")


def customers_rejected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined customer rows with reasons, severity and rule version."""
    return _plan(spark, source_dir).rejected("customers")


def orders_rejected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined order rows with reasons, severity and rule version."""
    return _plan(spark, source_dir).rejected("orders")


# --- gold and its reports --------------------------------------------------------

def order_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count and exact total per customer over validated orders."""
    return G.order_rollup(_plan(spark, source_dir).silver("orders"))


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold table."""
    return _plan(spark, source_dir).gold()


def orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated orders of customers missing from validated customers."""
    p = _plan(spark, source_dir)
    return G.orphan_orders(p.silver("orders"), p.silver("customers"))


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated customers without any validated order."""
    p = _plan(spark, source_dir)
    return G.customers_without_orders(p.silver("customers"), p.silver("orders"))


def region_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold totals per region."""
    return G.region_summary(_plan(spark, source_dir).gold())


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 largest gold totals, ranked."""
    return G.top_customers(_plan(spark, source_dir).gold(), 100)


def negative_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold rows with a negative total."""
    return G.negative_totals(_plan(spark, source_dir).gold())


# --- quality reports ---------------------------------------------------------------

def _quarantines(p: BatchPlan) -> dict:
    return {"customers": (p.rejected("customers"), "customer_id"),
            "orders": (p.rejected("orders"), "order_id")}


def rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every quarantined row of both entities, sorted for investigation."""
    return QR.rejected_row_listing(_quarantines(_plan(spark, source_dir)))


def rejection_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined rows per entity and whole reason string."""
    return QR.rejection_summary(_quarantines(_plan(spark, source_dir)))


def expectation_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passed and failed rows per rule, before filtering."""
    p = _plan(spark, source_dir)
    return QR.expectation_metrics(p.judged("customers"), p.rules("customers"), "customers_silver").unionByName(
        QR.expectation_metrics(p.judged("orders"), p.rules("orders"), "orders_silver"))


def expect_warn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of warning rules; rows are kept."""
    p = _plan(spark, source_dir)
    return QR.warning_violations(p.judged("customers"), p.rules("customers")).unionByName(
        QR.warning_violations(p.judged("orders"), p.rules("orders")))


def quality_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze = silver + quarantine audit per entity, each table counted on its own."""
    p = _plan(spark, source_dir)
    customers, orders = (
        QR.reconciliation(e, p.bronze(e), p.judged(e, p.silver(e)), p.rejected(e), p.rules(e))
        for e in ("customers", "orders"))
    return customers.unionByName(orders)


def severity_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Action per rule and quality mode."""
    return QR.severity_routing(_plan(spark, source_dir).rules_df)


def rule_set_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Problems in the rule sets (empty when sound)."""
    return QR.rule_set_problems(spark, _plan(spark, source_dir).rules_df, BRONZE_SCHEMAS)


# Stricter conditions a rule change is previewed with, by rule key.
STRICTER_CONDITIONS = {
    "customers.valid_customer_id": "customer_id IS NOT NULL AND customer_id > 0",
    "customers.valid_customer_name": "customer_name IS NOT NULL AND LENGTH(TRIM(customer_name)) > 0",
}


def rule_change_preview(spark: SparkSession, source_dir: str,
                        conditions: Mapping[str, str] = STRICTER_CONDITIONS) -> DataFrame:
    """Rows that changed rule conditions would quarantine, release or give another reason; writes nothing."""
    p = _plan(spark, source_dir)
    customers, orders = (
        QR.rule_change_preview(p.bronze(e, keep_line=True), ENTITIES[e], p.rules(e), p.rules(e).changed(conditions))
        for e in ENTITIES)
    return customers.unionByName(orders)


# --- profiling and duplicates --------------------------------------------------------

def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every column of the raw extract and feed tables."""
    src = _plan(spark, source_dir).sources
    return P.column_profile({t: src.table(t) for t in ("customer_rows", "order_rows", "customer_feed")})


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids on more than one bronze row, with their number of versions."""
    p = _plan(spark, source_dir)
    return P.duplicate_keys({
        "customers": (p.customers_bronze(), "customer_id", ("customer_name", "city", "customer_email")),
        "orders": (p.orders_bronze(), "order_id", ("customer_id", "amount", "city")),
    })


def orders_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated orders, one per order id, from the latest extract line."""
    p = _plan(spark, source_dir)
    silver = p.silver("orders", p.orders_bronze(keep_line=True))
    return P.latest_per_key(
        silver, "order_id", ("_source_file", LINE_COLUMN),
        ("order_id", "customer_id", "amount", "city", "region", "_source_file"),
    ).select("order_id", "customer_id", "amount", "city", "region", "_source_file")


# --- change data -------------------------------------------------------------------------

def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).feed_bronze()


def cdc_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customers from the change feed (deletes removed)."""
    return C.current_state(_feed(spark, source_dir))


def cdc_state_with_tombstones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Winning change per customer, deletes kept as tombstones."""
    return C.state_with_tombstones(_feed(spark, source_dir))


def cdc_feed_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows without a usable key or sequence."""
    return C.feed_rejects(_plan(spark, source_dir).sources.table("customer_feed"))


def late_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes delivered after a later change of the same customer."""
    return C.late_changes(_plan(spark, source_dir).sources.table("customer_feed"))


def cdc_delivery_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered change file: change types, rejects and late rows."""
    return C.delivery_stats(_plan(spark, source_dir).sources.table("customer_feed"))


def customers_as_of(spark: SparkSession, source_dir: str,
                    as_of_sequence: int = DEFAULT_AS_OF_SEQUENCE) -> DataFrame:
    """Current customers as of a sequence number."""
    return C.state_as_of(_feed(spark, source_dir), as_of_sequence)


def scd2_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 customer history from the change feed."""
    return C.scd2_history(_feed(spark, source_dir))


def current_vs_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change-fed current customers reconciled with validated customers."""
    p = _plan(spark, source_dir)
    return C.current_vs_silver(C.current_state(p.feed_bronze()), p.silver("customers"))



def cosmetic_changes(spark: SparkSession, source_dir: str, feed: str = "customer_edits") -> DataFrame:
    """Changes that only retype a value: other letter case or surrounding spaces."""
    return C.cosmetic_changes(feed_bronze(_plan(spark, source_dir).sources.table(feed)))


# --- run log -----------------------------------------------------------------------------

def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.parse_events(_plan(spark, source_dir).sources.table("run_events"))


def run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per run: start, end, whole seconds and final state."""
    return R.run_history(_events(spark, source_dir))


def flow_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest output and dropped counts per run and table."""
    return R.flow_progress(_events(spark, source_dir))


def run_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed runs with the failed flow count and first error line."""
    return R.run_failures(_events(spark, source_dir))


def expectation_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported expectation results per run, dataset and rule."""
    return R.expectation_history(_events(spark, source_dir))


def flow_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and user table: how long the flow ran and its last status."""
    return R.flow_durations(_events(spark, source_dir))


def run_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows written per second for each completed run."""
    return R.run_throughput(_events(spark, source_dir))


def row_count_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each table's output rows from one completed run to the next."""
    return R.row_count_drift(_events(spark, source_dir))


def quality_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily dropped records and output rows per job and table."""
    return R.quality_trend(_events(spark, source_dir))


def drop_rate_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with an unusually high drop rate for a table."""
    return R.drop_rate_anomalies(R.quality_trend(_events(spark, source_dir)))


def run_duration_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per job, the least-squares fit of run duration on rows written."""
    return R.run_duration_model(_events(spark, source_dir))


def table_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How stale each contracted table is, and how long it ever went without a refresh."""
    return R.table_freshness(_events(spark, source_dir), SourceSet(spark, source_dir).table("data_contracts"))


# --- delivery files and the runs that read them -----------------------------------------------

def quarantine_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run, the quarantined rows of files that joined or left its source set."""
    p = _plan(spark, source_dir)
    sources = p.sources.table("run_sources")
    return D.quarantine_growth(D.reading_runs(_events(spark, source_dir), sources), D.run_files(sources),
                               D.rows_per_file({e: (p.delivered(e), p.rules(e)) for e in ENTITIES}))


def quarantine_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long keys stay in quarantine across runs, and which run released them."""
    p = _plan(spark, source_dir)
    sources = p.sources.table("run_sources")
    return D.quarantine_age(D.reading_runs(_events(spark, source_dir), sources), D.run_files(sources),
                            {e: (p.delivered(e), p.rules(e), ENTITIES[e].id_column) for e in ENTITIES})


# --- landed files ----------------------------------------------------------------------------

def landing_ingest(spark: SparkSession, source_dir: str) -> LandingIngest:
    """Run the landing ingest once, on fresh state, over the source set's landed files."""
    job = LandingIngest(spark, scratch_dir(spark, "landing"))
    base, glob = SourceSet(spark, source_dir).stream_glob("landing_files")
    job.run(glob, base)
    return job


def landing_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze of landed order files (header-bound, evolved, rescued), from a fresh ingest run."""
    return landing_ingest(spark, source_dir).table(BRONZE)


def landing_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean landed orders, derived from bronze by a stream."""
    return landing_ingest(spark, source_dir).table(SILVER)


def landing_rescued(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows with rescued values, derived from bronze by a stream."""
    return landing_ingest(spark, source_dir).table(RESCUED)


def landing_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the three landing tables after one run on empty state."""
    return landing_ingest(spark, source_dir).row_counts()


def _landed(spark: SparkSession, source_dir: str):
    """(arrivals, first arrivals, bronze rows with file lineage) as one batch plan."""
    arrivals = L.with_positions(_plan(spark, source_dir).sources.table("landing_files"))
    files = L.first_arrivals(arrivals)
    return arrivals, files, L.parse_arrivals(arrivals, files, L.widen_columns([], files), keep_file=True)


def landing_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file arrival: ingested or ignored, with line, rescued and dropped counts."""
    arrivals, _, bronze = _landed(spark, source_dir)
    return L.file_audit(arrivals, bronze)


def schema_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """First sighting and file count of every landing header column."""
    return L.schema_registry(_landed(spark, source_dir)[1])


def schema_drift_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed files whose header differs from the previous file's."""
    return L.schema_drift(_landed(spark, source_dir)[1])


def rescued_column_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which landing columns fail their type, how often, with how many bad values."""
    return L.rescued_column_summary(L.rescued_rows(_landed(spark, source_dir)[2]))


def landing_late_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean landed orders dated more than 30 days before their file arrived."""
    return L.late_orders(L.silver_rows(_landed(spark, source_dir)[2]))


def landing_duplicate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids found more than once across ingested landing files."""
    return L.duplicate_orders(_landed(spark, source_dir)[2])


def order_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean landed orders with their customer's name, city and region as known on the order date."""
    feed = feed_bronze(_plan(spark, source_dir).sources.table("customer_feed"), keep_delivery=True)
    return C.order_customer_versions(L.silver_rows(_landed(spark, source_dir)[2]), feed)


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per order month and region of clean landed orders."""
    return L.approx_distinct_customers(L.silver_rows(_landed(spark, source_dir)[2]))




# --- statistics and alerts ----------------------------------------------------------------

def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of validated amounts per region."""
    return S.approx_quantiles(_plan(spark, source_dir).silver("orders"), "region", "amount")


def amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated orders far from their customer's median amount (median absolute deviation)."""
    silver = _plan(spark, source_dir).silver("orders").select("order_id", "customer_id", "amount")
    return S.mad_outliers(silver, "customer_id", "amount").select(
        "order_id", "customer_id", "amount", "median_amount", "mad")


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated customer ids grouped into people by shared email or name and city."""
    shared_dir(spark)  # label propagation checkpoints into the shared folder
    return S.identity_clusters(_plan(spark, source_dir).silver("customers"))


def quality_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts for owners from the run log: failed runs, growing quarantines, empty or failed contracted tables."""
    src = _plan(spark, source_dir).sources
    return A.quality_alerts(_events(spark, source_dir), src.table("data_contracts"))


def quarantine_by_source_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entity and extract file: rows read, kept and quarantined, and the quarantine share."""
    p = _plan(spark, source_dir)
    return QR.quarantine_by_source("customers", p.judged("customers"), p.rules("customers")).unionByName(
        QR.quarantine_by_source("orders", p.judged("orders"), p.rules("orders")))


def change_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose changes make up the largest shares of the feed, with their change mix."""
    return C.change_hotspots(_feed(spark, source_dir), 100)

