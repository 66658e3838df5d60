"""End to end on tiny made-up source sets: CSV extracts → medallion job → checks.

All names, addresses and figures below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from silverline.operators.quality import QualityFailure
from silverline.operators.runlog import parse_events, run_history
from silverline.plans import jobs
from silverline.plans.medallion import MedallionJob
from silverline.session import scratch_dir
from silverline.sources.events import RunLog
from silverline.sources.raw import CUSTOMER_FIELDS, ORDER_FIELDS, read_csv_extract
from silverline.streaming.landing import BRONZE, RESCUED, SILVER, LandingIngest

RULES = [
    ("customers.valid_customer_id", "customers", 1, "valid_customer_id", "customer_id IS NOT NULL", "critical", "1.0"),
    ("customers.valid_customer_name", "customers", 2, "valid_customer_name", "customer_name IS NOT NULL",
     "business_invalid", "1.0"),
    ("orders.valid_order_id", "orders", 1, "valid_order_id", "order_id IS NOT NULL", "critical", "1.0"),
    ("orders.valid_customer_id", "orders", 2, "valid_customer_id", "customer_id IS NOT NULL", "critical", "1.0"),
    ("orders.valid_amount", "orders", 3, "valid_amount", "amount IS NOT NULL", "business_invalid", "1.0"),
]
RULES_SCHEMA = ("rule_key string, rule_set string, position int, rule_name string, condition string, "
                "severity string, rule_version string")
CONTRACTS_SCHEMA = ("table_name string, version string, owner string, consumer string, "
                    "columns array<struct<name: string, type: string, nullable: boolean>>, "
                    "rules array<struct<description: string, sql: string, expect: string>>")
FEED_SCHEMA = ("source_file string, delivered_at timestamp, line_no bigint, customer_id string, "
               "customer_name string, city string, customer_email string, change_type string, sequence_num string")
CONTRACTS = [(
    "customer_order_summary", "1.0", "data", "analytics",
    [("customer_id", "long", False), ("customer_name", "string", True), ("city", "string", True),
     ("region", "string", True), ("order_count", "long", False), ("total_amount", "decimal", False)],
    [("rows", "SELECT COUNT(*) FROM {table}", "> 0"),
     ("no null id", "SELECT COUNT(*) FROM {table} WHERE customer_id IS NULL", "= 0"),
     ("no negative total", "SELECT COUNT(*) FROM {table} WHERE total_amount < 0", "= 0")],
)]
CHANGES = [("d7.csv", dt.datetime(2024, 9, 3), 2, "510", "Ines Prado", "Porto", None, "UPDATE", "40"),
           ("d7.csv", dt.datetime(2024, 9, 3), 3, "510", "Ines P. Prado", "Porto", None, "UPDATE", "44"),
           ("d7.csv", dt.datetime(2024, 9, 3), 4, "733", "Tarik Aydin", "Izmir", "t@mail.test", "INSERT", "12"),
           ("d8.csv", dt.datetime(2024, 9, 4), 2, "733", None, None, None, "DELETE", "9"),
           ("d8.csv", dt.datetime(2024, 9, 4), 3, "880", None, None, None, "DELETE", "51"),
           ("d8.csv", dt.datetime(2024, 9, 4), 4, "x-1", "Nobody", "Izmir", None, "INSERT", "52")]


def source_set(spark, tmp_path, customers: str, orders: str) -> str:
    root = tmp_path / "src"
    files = tmp_path / "files"
    files.mkdir()
    (files / "customers.csv").write_text(customers)
    (files / "orders.csv").write_text(orders)
    read_csv_extract(spark, str(files / "customers.csv"), CUSTOMER_FIELDS).write.parquet(
        str(root / "customer_rows.parquet"))
    read_csv_extract(spark, str(files / "orders.csv"), ORDER_FIELDS).write.parquet(str(root / "order_rows.parquet"))
    spark.createDataFrame(CHANGES, FEED_SCHEMA).write.parquet(str(root / "customer_feed.parquet"))
    spark.createDataFrame(RULES, RULES_SCHEMA).write.parquet(str(root / "quality_rules.parquet"))
    spark.createDataFrame(CONTRACTS, CONTRACTS_SCHEMA).write.parquet(str(root / "data_contracts.parquet"))
    return str(root)


CUSTOMER_HEADER = ",".join(CUSTOMER_FIELDS) + "\n"
ORDER_HEADER = ",".join(ORDER_FIELDS) + "\n"

#: Six customers, two of them without a name; the second row of 602 is a copy.
SHOP_CUSTOMERS = CUSTOMER_HEADER + "".join(f"{line}\n" for line in (
    "601,Mara Lind,Trondheim,mara@mail.test", "602,Owen Hart,Cork,", "602,Owen Hart,Cork,", "603,,Cork,desk@mail.test",
    "604,Yuki Mori,Oslo,yuki@mail.test", "605,,,", "606,Lea Brandt,Kiel,lea@mail.test"))
#: Refunds, a repeated buyer, two unusable amounts, one order without a customer and one of a nameless customer.
SHOP_ORDERS = ORDER_HEADER + "".join(f"{line}\n" for line in (
    "9001,604,18.25,Oslo", "9002,604,-3.25,Oslo", "9003,601,7.10,Trondheim", "9004,604,1.00,Oslo", "9005,606,12.345.6,Kiel",
    "9006,601,free,Trondheim", "9007,,4.40,Kiel", "9008,603,61.00,Cork"))
SOUND_CUSTOMERS = CUSTOMER_HEADER + "".join(f"{k},Member {k},Kiel,m{k}@mail.test\n" for k in range(20, 25))
SOUND_ORDERS = ORDER_HEADER + "".join(f"{700 + k},{20 + k % 3},{k}.50,Kiel\n" for k in range(8))


def _gold(job):
    return sorted((r["customer_id"], r["order_count"], r["total_amount"])
                  for r in job.tables()["customer_order_summary"].collect())


def test_mixed_extracts_in_drop_mode(spark, tmp_path):
    src = source_set(spark, tmp_path, SHOP_CUSTOMERS, SHOP_ORDERS)
    job = MedallionJob(spark, src, scratch_dir(spark, "scenario-shop"))
    counts = job.run().row_counts
    assert (counts["customers_bronze"], counts["customers_silver"], counts["customers_rejected"]) == (7, 5, 2)
    assert (counts["orders_bronze"], counts["orders_silver"], counts["orders_rejected"]) == (8, 5, 3)
    gold = {(c, n, t) for c, n, t in _gold(job)}
    assert gold == {(601, 1, Decimal("7.10")), (602, 0, Decimal("0.00")), (604, 3, Decimal("16.00")), (606, 0, Decimal("0.00"))}
    tables = job.tables()
    assert sorted((r["order_id"], r["rejection_reason"]) for r in tables["orders_rejected"].collect()) == [
        (9005, "VALID_AMOUNT"), (9006, "VALID_AMOUNT"), (9007, "VALID_CUSTOMER_ID")]
    assert sorted((r["customer_id"], r["customer_name"]) for r in tables["customers_current"].collect()) == [
        (510, "Ines P. Prado"), (733, "Tarik Aydin")]


def test_sound_extracts_in_fail_mode(spark, tmp_path):
    src = source_set(spark, tmp_path, SOUND_CUSTOMERS, SOUND_ORDERS)
    job = MedallionJob(spark, src, scratch_dir(spark, "scenario-sound"), mode="fail")
    counts = job.run().row_counts
    assert (counts["customers_silver"], counts["orders_silver"], counts["orders_rejected"]) == (5, 8, 0)
    assert _gold(job) == [(20, 3, Decimal("10.50")), (21, 3, Decimal("13.50")), (22, 2, Decimal("8.00")),
                          (23, 0, Decimal("0.00")), (24, 0, Decimal("0.00"))]
    checks = jobs.verified_run_checks(spark, job)
    assert {r["check"] for r in checks.collect()} == {"readable", "has_rows", "gold_has_rows",
                                                      "no_critical_rejects", "column_present", "contract_rule"}


def test_critical_fault_stops_a_run_or_its_checks(spark, tmp_path):
    src = source_set(spark, tmp_path, SOUND_CUSTOMERS + "12a,Rosa Vidal,Vigo,\n", SOUND_ORDERS)
    root = scratch_dir(spark, "scenario-fault")
    with pytest.raises(QualityFailure) as err:
        MedallionJob(spark, src, root, mode="fail").run()
    assert err.value.rule_name == "valid_customer_id" and "Rosa Vidal" in err.value.record
    stopped_by = spark.read.parquet(err.value.quarantine).select("customer_name", "rejection_reason").collect()
    assert [tuple(r) for r in stopped_by] == [("Rosa Vidal", "VALID_CUSTOMER_ID")]
    assert MedallionJob(spark, src, root).store.manifest() == {}
    job = MedallionJob(spark, src, root)
    assert job.run().row_counts["customers_rejected"] == 1
    with pytest.raises(jobs.VerificationFailed) as failed:
        jobs.verified_run_checks(spark, job)
    rows = {(r["check"], r["subject"]): r["passed"] for r in failed.value.checks.collect()}
    assert rows[("no_critical_rejects", "customers_rejected")] is False
    assert not any(check == "contract_rule" for check, _ in rows)


def test_log_of_a_failed_run(spark, tmp_path):
    """The failed table comes with its rule and a record; what reads it is skipped, everything else is built."""
    src = source_set(spark, tmp_path, SOUND_CUSTOMERS, SOUND_ORDERS + "800,,3.00,Kiel\n")
    rows = {r["table_name"]: (r["status"], r["failed_rule"], r["output_rows"]) for r in jobs.failed_run_log(spark, src).collect()}
    done = {"customers_bronze": 5, "orders_bronze": 9, "customers_rejected": 0, "orders_rejected": 1, "customers_silver": 5,
            "customers_cdc_bronze": 6, "customers_current": 2}
    assert rows == {t: ("COMPLETED", None, n) for t, n in done.items()} | {
        "orders_silver": ("FAILED", "valid_customer_id", None), "customer_order_summary": ("SKIPPED", None, None)}
    root = scratch_dir(spark, "scenario-live-log")
    log = RunLog(spark, f"{root}/log")
    with pytest.raises(QualityFailure):
        MedallionJob(spark, src, root, mode="fail", run_log=log).run("r")
    statuses: dict = {}
    for r in parse_events(log.read()).where("event_type = 'flow_progress'").orderBy("ts").collect():
        statuses.setdefault(r["flow_name"], []).append(r["d"]["flow_progress"]["status"])
        if statuses[r["flow_name"]][-1] == "FAILED":
            assert '"order_id":800' in r["d"]["flow_progress"]["error"]["record"]
    assert statuses["orders_silver"] == ["RUNNING", "FAILED"] and statuses["customers_current"] == ["RUNNING", "COMPLETED"]
    assert {r["final_state"] for r in run_history(parse_events(log.read())).collect()} == {"FAILED"}


def test_failed_run_does_not_extend_published_stream_tables(spark, tmp_path):
    src = source_set(spark, tmp_path, SOUND_CUSTOMERS, SOUND_ORDERS)
    root = scratch_dir(spark, "scenario-snapshot")
    job = MedallionJob(spark, src, root)
    job.run()
    spark.createDataFrame([("d9.csv", dt.datetime(2024, 9, 5), 2, "1", "New", "Porto", None, "INSERT", "60")], FEED_SCHEMA).write.mode(
        "append").parquet(f"{src}/customer_feed.parquet")
    spark.createDataFrame([("late.csv", 2, None, "No id", None, None)], "source_file string, line_no bigint, customer_id string, "
                          "customer_name string, city string, customer_email string").write.mode("append").parquet(f"{src}/customer_rows.parquet")
    with pytest.raises(QualityFailure):
        MedallionJob(spark, src, root, mode="fail").run()
    assert job.tables()["customers_cdc_bronze"].count() == len(CHANGES)
    assert MedallionJob(spark, src, root).run().row_counts["customers_cdc_bronze"] == len(CHANGES) + 1


def test_landing_over_several_runs(spark, tmp_path):
    """Each run adds files; counts are those of all tables after it, and of rows dropped in it."""
    day = dt.datetime(2024, 11, 20, 6)
    header = "order_id,customer_id,amount,order_date"
    runs = [
        ({"w47/a.csv": f"{header}\nK-8,V3,5.05,2024-11-19\n,V3,6.00,2024-11-19\n"}, (2, 1, 0), 1),
        ({"w47/b.csv": f"amount,{header[:20]},order_date\n\"1,5\",K-9,V9,2024-11-31\n", "w47/c.csv": f"{header}\n"}, (3, 1, 1), 0),
        ({"w48/a.csv": f"{header},channel\n,V1,2.00,2024-11-20,web\n,V2,2.00,2024-11-20,app\nK-10,V2,0.99,2024-11-20,app\n"},
         (6, 2, 1), 2),
    ]
    folder, state = tmp_path / "arrivals", scratch_dir(spark, "scenario-landing")
    for k, (files, counts, dropped) in enumerate(runs):
        spark.createDataFrame([(name, day + dt.timedelta(days=k), text) for name, text in files.items()],
                              "file_path string, arrived_at timestamp, content string").write.parquet(str(folder / f"d={k}"))
        job = LandingIngest(spark, state)
        assert job.run(str(folder)).dropped_null_order_id == dropped
        assert (job.table(BRONZE).count(), job.table(SILVER).count(), job.table(RESCUED).count()) == counts


def test_empty_extracts_publish_empty_tables(spark, tmp_path):
    header_only = "customer_id,customer_name,city,customer_email\n"
    src = source_set(spark, tmp_path, header_only, "order_id,customer_id,amount,city\n")
    job = MedallionJob(spark, src, scratch_dir(spark, "scenario-empty"))
    counts = job.run().row_counts
    assert counts["customers_bronze"] == 0 and counts["orders_silver"] == 0
    assert counts["customer_order_summary"] == 0
    checks = {(r["check"], r["subject"]): r["passed"] for r in jobs.health_checks_of(spark, job).collect()}
    assert checks[("gold_has_rows", "customer_order_summary")] is True  # both silver tables are empty
    assert checks[("has_rows", "customers_bronze")] is False
