"""Job semantics: publication, failure isolation, run log, statistics on the sf0.01 tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from silverline.operators.quality import QualityFailure
from silverline.operators.runlog import parse_events, run_history
from silverline.plans import catalog, jobs
from silverline.plans.medallion import MEDALLION_TABLES, MedallionJob
from silverline.session import scratch_dir
from silverline.sources.events import RunLog
from silverline.sources.raw import read_csv_extract


def test_medallion_run_balances_and_logs(spark, sf_dir):
    root = scratch_dir(spark, "test-medallion")
    log = RunLog(spark, f"{root}/log")
    job = MedallionJob(spark, sf_dir, f"{root}/out", run_log=log)
    result = job.run("run-1")
    counts = result.row_counts
    assert set(MEDALLION_TABLES) <= set(counts)
    for e in ("customers", "orders"):
        assert counts[f"{e}_silver"] + counts[f"{e}_rejected"] == counts[f"{e}_bronze"]
    assert counts["customer_order_summary"] == counts["customers_silver"]
    history = {r["update_id"]: r["final_state"] for r in run_history(parse_events(log.read())).collect()}
    assert history == {"run-1": "COMPLETED"}
    one_stamp = job.tables()["customers_bronze"].select(F.count_distinct("_ingested_at")).first()[0]
    assert one_stamp == 1


def test_failed_run_keeps_published_tables(spark, sf_dir):
    root = scratch_dir(spark, "test-fail")
    MedallionJob(spark, sf_dir, root).run("run-1")
    before = MedallionJob(spark, sf_dir, root).store.manifest()
    log = RunLog(spark, f"{root}/log")
    with pytest.raises(QualityFailure) as err:
        MedallionJob(spark, sf_dir, root, mode="fail", run_log=log).run("run-2")
    assert err.value.rule_name == "valid_customer_id" and err.value.record
    assert MedallionJob(spark, sf_dir, root).store.manifest() == before
    states = {r["update_id"]: r["final_state"] for r in run_history(parse_events(log.read())).collect()}
    assert states == {"run-2": "FAILED"}


def test_full_refresh_matches_first_run(spark, sf_dir):
    counts = {r["table_name"]: r["row_count"] for r in jobs.full_refresh(spark, sf_dir).collect()}
    assert len(counts) == 12
    assert counts["customers_current"] == catalog.cdc_current_state(spark, sf_dir).count()
    assert counts["orders_autoloader_silver"] == catalog.landing_silver(spark, sf_dir).count()


def test_identity_clusters_match_union_find(spark, sf_dir):
    silver = catalog.customers_silver(spark, sf_dir).select(
        "customer_id", "customer_name", "city", "customer_email").collect()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = defaultdict(list)
    for r in silver:
        find(r["customer_id"])
        if r["customer_email"] is not None:
            by_key[("e", r["customer_email"].strip(" ").lower())].append(r["customer_id"])
        if r["customer_name"] not in (None, "") and r["city"] is not None:
            by_key[("n", r["customer_name"].lower(), r["city"].lower())].append(r["customer_id"])
    for ids in by_key.values():
        for other in ids[1:]:
            union(ids[0], other)
    sizes = defaultdict(int)
    for x in list(parent):
        sizes[find(x)] += 1
    expected = {x: (find(x), sizes[find(x)]) for x in parent}
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in catalog.customer_identity_clusters(spark, sf_dir).collect()}
    assert got == expected


def test_quantiles_rank_bound(spark, sf_dir):
    silver = catalog.orders_silver(spark, sf_dir).select("region", "amount").collect()
    values = defaultdict(list)
    for r in silver:
        values[r["region"]].append(float(r["amount"]))
    for r in catalog.approx_amount_quantiles(spark, sf_dir).collect():
        vs = sorted(values[r["region"]])
        n = len(vs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vs
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_estimates_within_bounds(spark, sf_dir):
    silver = catalog.landing_silver(spark, sf_dir).filter(F.col("order_date").isNotNull())
    exact = {(r["m"], r["region"]): r["c"] for r in silver.groupBy(
        F.trunc("order_date", "month").alias("m"), "region").agg(F.count_distinct("customer_id").alias("c")).collect()}
    got = {(r["month"], r["region"]): r["estimated_customers"]
           for r in catalog.approx_distinct_customers(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for k, c in exact.items():
        if c < 100:
            assert got[k] == c
        else:
            assert abs(got[k] - c) <= 0.05 * c


def test_csv_extract_round_trip(spark, tmp_path):
    path = str(tmp_path / "customers.csv")
    # a made-up extract with padding, an empty field and a quoted comma
    with open(path, "w") as f:
        f.write('customer_id,customer_name,city,customer_email\n1,  Ann ,Oslo,a@x.no\n 2,"Bo, Jr",,b@x.no\n')
    rows = read_csv_extract(spark, path, ("customer_id", "customer_name", "city", "customer_email")).collect()
    assert [(r["customer_id"], r["customer_name"], r["city"]) for r in rows] == [
        ("1", "  Ann ", "Oslo"), (" 2", "Bo, Jr", None)]
    assert os.path.basename(rows[0]["source_file"]) == "customers.csv"


def test_csv_extract_lines_stay_with_their_task(spark, tmp_path):
    """Numbering lines takes a small table of file parts to them, whatever the size of the extract."""
    (tmp_path / "customers.csv").write_text("customer_id,city\n1,Oslo\n2,Bergen\n")  # made up
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for files too large to be sent whole
    try:
        rows = read_csv_extract(spark, str(tmp_path / "customers.csv"), ("customer_id", "city"))
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
        assert [(r["line_no"], r["city"]) for r in rows.collect()] == [(2, "Oslo"), (3, "Bergen")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_expected_counts_defaults(spark, sf_dir):
    rows = {r["table_name"]: (r["actual"], r["passed"]) for r in jobs.expected_counts(spark, sf_dir).collect()}
    assert rows["quality_rules"] == (pq.read_metadata(os.path.join(sf_dir, "quality_rules.parquet")).num_rows, True)
    assert rows["no_such_table"] == (None, False)


def test_published_tables_equal_reports(spark, sf_dir):
    job = MedallionJob(spark, sf_dir, scratch_dir(spark, "test-published"))
    job.run()
    tables = job.tables()
    for name in ("customers_silver", "customers_rejected", "orders_silver", "orders_rejected",
                 "customer_order_summary", "customers_current"):
        published = tables[name]
        report = getattr(catalog, "cdc_current_state" if name == "customers_current" else name)(spark, sf_dir)
        assert published.columns == report.columns, name
        key = [c for c in report.columns if c != "_ingested_at"]
        assert published.select(key).exceptAll(report.select(key)).count() == 0, name
        assert report.select(key).exceptAll(published.select(key)).count() == 0, name


def test_failed_run_can_be_retried_with_its_run_id(spark, sf_dir):
    root = scratch_dir(spark, "test-retry")
    with pytest.raises(QualityFailure):
        MedallionJob(spark, sf_dir, root, mode="fail").run("run-7")
    result = MedallionJob(spark, sf_dir, root).run("run-7")
    assert result.row_counts["customers_silver"] > 0
    assert set(MedallionJob(spark, sf_dir, root).store.manifest()) >= set(MEDALLION_TABLES)


def test_run_log_carries_expectation_results(spark, sf_dir):
    from silverline.operators.runlog import expectation_history

    root = scratch_dir(spark, "test-expectations")
    log = RunLog(spark, f"{root}/log")
    MedallionJob(spark, sf_dir, f"{root}/out", run_log=log).run("run-e")
    logged = {(r["dataset"], r["expectation"]): (r["passed_records"], r["failed_records"])
              for r in expectation_history(parse_events(log.read())).collect()}
    measured = {(r["dataset"], r["rule_name"]): (r["passed_records"], r["failed_records"])
                for r in catalog.expectation_metrics(spark, sf_dir).collect()}
    assert logged == measured


def test_command_line_report_and_medallion(spark, sf_dir, tmp_path):
    from silverline.__main__ import main

    out = str(tmp_path / "region")
    assert main(["report", "region_summary", "--source", sf_dir, "--to", out]) == 0
    assert sorted(r["region"] for r in spark.read.parquet(out).collect()) == ["NO", "UNKNOWN"]
    warehouse = scratch_dir(spark, "test-cli")
    assert main(["medallion", "--source", sf_dir, "--output", warehouse]) == 0
    assert set(MedallionJob(spark, sf_dir, warehouse).store.manifest()) >= set(MEDALLION_TABLES)


def test_expected_counts_from_a_figures_file(spark, tmp_path):
    import json

    src = tmp_path / "src"
    # a made-up source set with one small table and a figures file beside it
    spark.createDataFrame([(1,), (2,)], "x int").write.parquet(str(src / "quality_rules.parquet"))
    (src / "expected_counts.json").write_text(json.dumps({"quality_rules": 2, "order_rows": 10}))
    rows = {r["table_name"]: (r["expected"], r["actual"], r["passed"])
            for r in jobs.expected_counts(spark, str(src)).collect()}
    assert rows == {"quality_rules": (2, 2, True), "order_rows": (10, None, False)}
