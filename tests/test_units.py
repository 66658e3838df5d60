"""Value-level tests on small rows built here (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from silverline.functions.parsing import parse_amount, parse_iso_date, parse_long, trim_spaces
from silverline.functions.region import derive_region
from silverline.operators import cdc as C
from silverline.operators import checks as K
from silverline.operators import gold as G
from silverline.operators.bronze import customers_bronze, orders_bronze
from silverline.operators.quality import (
    CUSTOMERS,
    ORDERS,
    QualityError,
    RuleSet,
    judge,
    rejected_rows,
    silver_rows,
)
from silverline.operators.quality_reports import rule_set_problems, severity_routing
from silverline.plans.batch import BRONZE_SCHEMAS

RAW_CUSTOMER = "source_file string, line_no bigint, customer_id string, customer_name string, city string, customer_email string"
RAW_ORDER = "source_file string, line_no bigint, order_id string, customer_id string, amount string, city string"
RULE_COLS = ("rule_key", "rule_set", "position", "rule_name", "condition", "severity", "rule_version")
SHIPPED_RULES = [
    ("customers.valid_customer_id", "customers", 1, "valid_customer_id", "customer_id IS NOT NULL", "critical", "1.0"),
    ("customers.valid_customer_name", "customers", 2, "valid_customer_name", "customer_name IS NOT NULL",
     "business_invalid", "1.0"),
    ("customers.valid_customer_email", "customers", 3, "valid_customer_email", "customer_email IS NOT NULL",
     "warning", "1.0"),
    ("orders.valid_order_id", "orders", 1, "valid_order_id", "order_id IS NOT NULL", "critical", "1.0"),
    ("orders.valid_customer_id", "orders", 2, "valid_customer_id", "customer_id IS NOT NULL", "critical", "1.0"),
    ("orders.valid_amount", "orders", 3, "valid_amount", "amount IS NOT NULL", "business_invalid", "1.0"),
]


def rules(name: str) -> RuleSet:
    return RuleSet.from_rows(name, [dict(zip(RULE_COLS, r)) for r in SHIPPED_RULES])


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_parse_long_is_strict(spark):
    values = ["77", " 77", "12e3", "１２", "12345678901234567890", "+41", "-5", "007", None, ""]
    assert one_col(spark, values, parse_long) == [77, None, None, None, None, 41, -5, 7, None, None]


def test_parse_amount_rules(spark):
    values = ["1,234.50", " 15.00", "€15.00", "7,5", "1e3", "0012.50", "12.345", "123456789.00",
              "NOT_A_NUMBER", "-3.10", "5.", ".5"]
    got = one_col(spark, values, parse_amount)
    assert got == [Decimal("1234.50"), None, None, Decimal("75.00"), None, Decimal("12.50"), Decimal("12.35"),
                   None, None, Decimal("-3.10"), None, None]


def test_parse_iso_date(spark):
    got = one_col(spark, ["2024-02-29", "2024-02-30", "2024-2-1", "20240105", None], parse_iso_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, None]


def test_trim_spaces_only(spark):
    got = one_col(spark, ["  Ann ", "\tAnn\t", "   ", " Ann", None], trim_spaces)
    assert got == ["Ann", "\tAnn\t", "", " Ann", None]


def test_region_is_exact(spark):
    df = spark.createDataFrame([("Oslo",), ("Stockholm",), (" Oslo ",), ("oslo",), (None,), ("Bergen",)], "city string")
    assert [r[0] for r in derive_region(df).select("region").collect()] == [
        "NO", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "NO"]


def _customers(spark, rows):
    return customers_bronze(spark.createDataFrame([("f", i, *r) for i, r in enumerate(rows)], RAW_CUSTOMER))


def test_customer_quarantine_and_silver(spark):
    bronze = _customers(spark, [
        ("1", "  Ann  ", " Oslo ", "a@x.no"),  # valid, padded
        ("2", None, "Bergen", None),  # no name: business_invalid
        (None, "Bob", "Oslo", "b@x.no"),  # no id: critical
        ("x", None, None, None),  # both rules fail
        ("5", "   ", "Oslo", None),  # blank name passes as ''
    ])
    r = rules("customers")
    judged = judge(bronze, CUSTOMERS, r)
    silver = {row["customer_id"]: row for row in silver_rows(judged, r).collect()}
    assert set(silver) == {1, 5}
    assert silver[1]["customer_name"] == "Ann" and silver[1]["city"] == "Oslo" and silver[1]["region"] == "NO"
    assert silver[1]["customer_email"] == "a@x.no"
    assert silver[5]["customer_name"] == ""
    rej = sorted(rejected_rows(judged, CUSTOMERS, r).collect(), key=lambda x: x["rejection_reason"])
    reasons = [(x["rejection_reason"], x["rejection_severity"], x["rule_version"]) for x in rej]
    assert reasons == [
        ("VALID_CUSTOMER_ID", "critical", "1.0"),
        ("VALID_CUSTOMER_ID, VALID_CUSTOMER_NAME", "critical", "1.0"),
        ("VALID_CUSTOMER_NAME", "business_invalid", "1.0"),
    ]
    assert "region" not in rejected_rows(judged, CUSTOMERS, r).columns


def test_quarantine_keeps_raw_values(spark):
    bronze = _customers(spark, [(None, "  Padded  ", " Oslo ", None)])
    r = rules("customers")
    row = rejected_rows(judge(bronze, CUSTOMERS, r), CUSTOMERS, r).first()
    assert row["customer_name"] == "  Padded  " and row["city"] == " Oslo "


def test_null_condition_counts_as_violation_and_highest_severity_wins(spark):
    custom = RuleSet("customers", tuple(sorted(rules("customers").rules, key=lambda x: -x.position)))
    # a condition that is NULL for a NULL name
    from dataclasses import replace
    custom = RuleSet("customers", tuple(
        replace(x, condition="length(customer_name) > 0") if x.name == "valid_customer_name" else x
        for x in custom.rules))
    bronze = _customers(spark, [(None, None, "Oslo", "e")])
    judged = judge(bronze, CUSTOMERS, custom)
    assert silver_rows(judged, custom).count() == 0
    row = rejected_rows(judged, CUSTOMERS, custom).first()
    assert row["rejection_severity"] == "critical"


def test_fail_mode_raises_naming_rule_and_record(spark):
    bronze = _customers(spark, [("1", "Ann", "Oslo", "a"), (None, "Bob", "Oslo", "b")])
    r = rules("customers")
    with pytest.raises(Exception) as err:
        silver_rows(judge(bronze, CUSTOMERS, r), r, "fail").collect()
    assert "valid_customer_id" in str(err.value) and "Bob" in str(err.value)


def test_fail_mode_business_rules_only_drop(spark):
    bronze = _customers(spark, [("1", None, "Oslo", "a"), ("2", "Ann", "Oslo", "b")])
    r = rules("customers")
    assert [x["customer_id"] for x in silver_rows(judge(bronze, CUSTOMERS, r), r, "fail").collect()] == [2]


def test_unknown_severity_and_mode_rejected(spark):
    bad = [dict(zip(RULE_COLS, ("c.x", "customers", 1, "x", "true", "urgent", "1.0")))]
    with pytest.raises(QualityError):
        RuleSet.from_rows("customers", bad)
    df = spark.createDataFrame([r for r in SHIPPED_RULES], ", ".join(
        f"{c} {'int' if c == 'position' else 'string'}" for c in RULE_COLS))
    with pytest.raises(QualityError):
        severity_routing(df, modes=("drop", "strict"))


def test_rule_set_validation_finds_problems(spark):
    rows = SHIPPED_RULES + [
        ("customers.dup", "customers", 1, "valid_customer_id", "customer_id > 0", "critical", "1.0"),
        ("orders.bad", "orders", 9, "bad", "no_such_column IS NULL", "critical", "1.0"),
        ("orders.notbool", "orders", 10, "notbool", "amount + 1", "warning", "1.0"),
        ("orders.whole", "orders", 21, "whole", "count(*) > 0", "warning", "1.0"),
        ("orders.window", "orders", 22, "window", "row_number() over (order by amount) = 1", "warning", "1.0"),
        ("orders.sev", "orders", 11, "sev", "true", "Critical", "1.0"),
        ("items.x", "items", 1, "x", "true", "warning", "1.0"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'position' else 'string'}" for c in RULE_COLS))
    got = {(r[0], r[1]) for r in rule_set_problems(spark, df, BRONZE_SCHEMAS).collect()}
    assert got == {
        ("customers.dup", "duplicate_name"), ("customers.valid_customer_id", "duplicate_name"),
        ("customers.dup", "duplicate_position"), ("customers.valid_customer_id", "duplicate_position"),
        ("orders.bad", "bad_condition"), ("orders.notbool", "bad_condition"),
        ("orders.whole", "bad_condition"), ("orders.window", "bad_condition"),
        ("orders.sev", "unknown_severity"), ("items.x", "unknown_rule_set"),
    }


def _orders(spark, rows):
    return orders_bronze(spark.createDataFrame([("f", i, *r) for i, r in enumerate(rows)], RAW_ORDER))


def test_gold_totals_orphans_and_zero_fill(spark):
    cust = silver_rows(judge(_customers(spark, [("70", "Ida", "Vaasa", None), ("71", "Per", " Oslo", "p@mail.test"),
                                                ("72", "Zoe", None, None), ("73", "Kai", "Turku", None)]), CUSTOMERS,
                             rules("customers")), rules("customers"))
    orders = silver_rows(judge(_orders(spark, [("1", "71", "0.01", "a"), ("2", "71", "0.02", "a"), ("3", "71", "-4", "a"),
                                               ("4", "5000", "9", "b"), ("5", "5001", "9", "b"), ("6", "73", "abc", "c"),
                                               ("7", "70", "1,250.75", "c")]), ORDERS, rules("orders")), rules("orders"))
    gold = G.customer_order_summary(cust, orders)
    assert "customer_email" not in gold.columns
    assert dict(gold.dtypes)["total_amount"] == "decimal(20,2)"
    got = {r["customer_id"]: (r["order_count"], r["total_amount"]) for r in gold.collect()}
    assert got == {70: (1, Decimal("1250.75")), 71: (3, Decimal("-3.97")), 72: (0, Decimal("0.00")), 73: (0, Decimal("0.00"))}
    assert sorted(r["customer_id"] for r in G.orphan_orders(orders, cust).collect()) == [5000, 5001]
    assert sorted(r["customer_id"] for r in G.customers_without_orders(cust, orders).collect()) == [72, 73]


def test_gold_with_empty_orders(spark):
    cust = silver_rows(judge(_customers(spark, [("1", "Ann", "Oslo", "a@x")]), CUSTOMERS, rules("customers")),
                       rules("customers"))
    orders = silver_rows(judge(_orders(spark, []), ORDERS, rules("orders")), rules("orders"))
    assert [(r["order_count"], r["total_amount"]) for r in G.customer_order_summary(cust, orders).collect()] == [
        (0, Decimal("0.00"))]


FEED = "customer_id bigint, customer_name string, city string, customer_email string, change_type string, sequence_num bigint"


def test_cdc_winner_rules(spark):
    changes = [
        (1, "A", "Oslo", "a", "INSERT", 1),
        (1, "A2", "Oslo", "a", "UPDATE", 3),
        (1, "A1", "Oslo", "a", "UPDATE", 2),  # arrives late, lower sequence
        (2, "B", "Oslo", "b", "INSERT", 1),
        (2, "B", "Oslo", "b", "DELETE", 5),
        (2, "B9", "Oslo", "b", "UPDATE", 4),  # late and lower than the delete: stays deleted
        (3, "C", None, "c", "UPDATE", 7),  # update of an unseen key inserts
        (4, "D", "Oslo", "d", "DELETE", 2),  # delete of an unseen key shows nothing
        (5, "E1", "Oslo", "e", "UPDATE", 9),  # tie: DELETE wins
        (5, "E2", "Oslo", "e", "DELETE", 9),
        (6, "F1", None, "f", "UPDATE", 9),  # tie without delete: greatest values win, NULL lowest
        (6, "F1", "Oslo", "f", "MERGE", 9),
        (None, "N", "Oslo", "n", "INSERT", 1),  # no key: not applied
        (7, "G", "Oslo", "g", "Delete", 1),  # not exactly DELETE: an upsert
    ]
    feed = spark.createDataFrame(changes, FEED)
    current = {r["customer_id"]: (r["customer_name"], r["city"]) for r in C.current_state(feed).collect()}
    assert current == {1: ("A2", "Oslo"), 3: ("C", None), 6: ("F1", "Oslo"), 7: ("G", "Oslo")}
    state = {r["customer_id"]: r["is_deleted"] for r in C.state_with_tombstones(feed).collect()}
    assert state == {1: False, 2: True, 3: False, 4: True, 5: True, 6: False, 7: False}
    # any split and order of the feed gives the same answer
    parts = [feed.filter(F.col("sequence_num") % 2 == k) for k in (0, 1)]
    merged = C.merge_states(C.state_with_tombstones(parts[1]), C.state_with_tombstones(parts[0]))
    assert sorted(map(tuple, C.current_from_state(merged).collect())) == sorted(
        map(tuple, C.current_state(feed).collect()))


def test_scd2_history(spark):
    feed = spark.createDataFrame([
        (1, "A", "Oslo", "a", "INSERT", 1), (1, "A", "Oslo", "a", "UPDATE", 2),
        (1, "A", "Oslo", "a", "DELETE", 3), (1, "B", "Oslo", "a", "INSERT", 5),
    ], FEED)
    got = sorted((r["valid_from"], r["valid_to"], r["is_current"], r["customer_name"])
                 for r in C.scd2_history(feed).collect())
    assert got == [(1, 2, False, "A"), (2, 3, False, "A"), (5, None, True, "B")]


def test_expectation_parsing():
    assert K.evaluate_expectation(5, "> 0") == "passed"
    assert K.evaluate_expectation(0, "= 0") == "passed"
    assert K.evaluate_expectation(1000, "< 1000") == "violated"
    assert K.evaluate_expectation(None, "= 0") == "violated"
    assert K.evaluate_expectation(3, ">= 0") == "error"
    assert K.evaluate_expectation(3, "about 3") == "error"


def test_contract_rules_keep_regex_braces(spark):
    df = spark.createDataFrame([("a@b.no",), ("bad",)], "customer_email string")
    contract = K.Contract("t", "1", "o", "c", (K.ContractColumn("customer_email", "string", True),
                                                K.ContractColumn("missing", "long", False)), (
        K.ContractRule("emails", "SELECT COUNT(*) FROM {table} WHERE customer_email NOT RLIKE '^[^@]+@[^@]+[.][a-z]{2,}$'",
                       "= 1"),
        K.ContractRule("bad column", "SELECT COUNT(*) FROM {table} WHERE nope = 1", "= 0"),
    ))
    rows = {r["description"]: (r["actual"], r["status"]) for r in K.contract_rules(spark, [contract], {"t": df}).collect()}
    assert rows == {"emails": (1, "passed"), "bad column": (None, "violated")}
    cols = {r["column_name"]: r["present"] for r in K.contract_columns(spark, [contract], {"t": df}).collect()}
    assert cols == {"customer_email": True, "missing": False}
    strict = {r["column_name"]: (r["type_ok"], r["nullable_ok"])
              for r in K.contract_strict(spark, [contract], {"t": df}).collect()}
    assert strict == {"customer_email": (True, True), "missing": (False, False)}


def test_missing_table_fails_counts(spark):
    tables = K.resolve({"ok": lambda: spark.range(3), "gone": lambda: spark.read.parquet("/nonexistent/path")})
    rows = {r["table_name"]: (r["actual"], r["passed"])
            for r in K.expected_counts(spark, tables, {"ok": 3, "gone": 0}).collect()}
    assert rows == {"ok": (3, True), "gone": (None, False)}


@pytest.mark.parametrize("following", [True, False])
def test_neighbours_of_a_hot_key_over_several_ranges(spark, following):
    from pyspark.sql import Window

    # made-up rows: one key holds most rows, others have a few
    rows = [(1, s) for s in range(0, 3000, 3)] + [(k, s) for k in range(2, 40) for s in (5, 1, 9)]
    df = spark.createDataFrame(rows, "k bigint, s bigint")
    step = F.lead if following else F.lag
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = C.beside_in_key(df, "k", "s", "s", "other", following).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = df.withColumn("other", step("s").over(Window.partitionBy("k").orderBy("s"))).collect()
    assert sorted(got, key=str) == sorted(want, key=str)


EVENT = ("event_id string, timestamp timestamp, event_type string, level string, "
         "origin struct<pipeline_name: string, update_id: string, flow_name: string>, details string, message string")


def test_quality_alerts_and_outbox(spark, tmp_path):
    from silverline.operators.alerts import contract_alerts, push_alerts, quality_alerts
    from silverline.operators.runlog import parse_events

    t = dt.datetime(2025, 1, 1, 8)
    h = dt.timedelta(hours=1)

    def ev(i, ts, etype, run, flow, details, level="INFO", msg="m"):
        return (f"e{i}", ts, etype, level, ("p1", run, flow), details, msg)

    # a made-up run log: two completed runs (quarantine grows, gold empty in the second) and a failed run
    events = [
        ev(1, t, "update_progress", "r1", None, '{"update_progress":{"state":"RUNNING"}}'),
        ev(2, t + h, "flow_progress", "r1", "orders_rejected",
           '{"flow_progress":{"status":"COMPLETED","metrics":{"num_output_rows":10}}}'),
        ev(11, t + h, "flow_progress", "r1", "customers_rejected",
           '{"flow_progress":{"status":"COMPLETED","metrics":{"num_output_rows":0}}}'),
        ev(12, t + 25 * h, "flow_progress", "r2", "customers_rejected",
           '{"flow_progress":{"status":"COMPLETED","metrics":{"num_output_rows":7}}}'),
        ev(3, t + 2 * h, "update_progress", "r1", None, '{"update_progress":{"state":"COMPLETED"}}'),
        ev(4, t + 24 * h, "update_progress", "r2", None, '{"update_progress":{"state":"RUNNING"}}'),
        ev(5, t + 25 * h, "flow_progress", "r2", "orders_rejected",
           '{"flow_progress":{"status":"COMPLETED","metrics":{"num_output_rows":30}}}'),
        ev(6, t + 25 * h, "flow_progress", "r2", "customer_order_summary",
           '{"flow_progress":{"status":"COMPLETED","metrics":{"num_output_rows":0}}}'),
        ev(7, t + 26 * h, "update_progress", "r2", None, '{"update_progress":{"state":"COMPLETED"}}'),
        ev(8, t + 48 * h, "update_progress", "r3", None, '{"update_progress":{"state":"RUNNING"}}'),
        ev(9, t + 49 * h, "flow_progress", "r3", "orders_silver", '{"flow_progress":{"status":"FAILED"}}',
           "ERROR", "boom\nstack"),
        ev(10, t + 50 * h, "update_progress", "r3", None, '{"update_progress":{"state":"FAILED"}}'),
    ]
    contracts = spark.createDataFrame(
        [("orders_silver", "finance"), ("customer_order_summary", "analytics")], "table_name string, owner string")
    alerts = quality_alerts(parse_events(spark.createDataFrame(events, EVENT)), contracts)
    got = sorted((r["alert_type"], r["update_id"], r["table_name"], r["owner"]) for r in alerts.collect())
    assert got == [
        ("contract_table_empty", "r2", "customer_order_summary", "analytics"),
        ("contract_table_failed", "r3", "orders_silver", "finance"),
        ("quarantine_growth", "r2", "customers_rejected", "unassigned"),
        ("quarantine_growth", "r2", "orders_rejected", "finance"),
        ("run_failed", "r3", None, "analytics"),
        ("run_failed", "r3", None, "finance"),
    ]
    assert alerts.filter("raised_at IS NULL").count() == 0
    checks = spark.createDataFrame([("orders_silver", "no refunds", False), ("orders_silver", "has rows", True)],
                                   "table_name string, detail string, passed boolean")
    assert [(r["alert_type"], r["owner"], r["detail"]) for r in contract_alerts(checks, contracts).collect()] == [
        ("contract_broken", "finance", "no refunds")]
    outbox = str(tmp_path / "outbox")
    push_alerts(alerts, outbox)
    push_alerts(alerts, outbox)
    assert spark.read.parquet(outbox).count() == 12


def test_column_profile_counts_empty_tables_too(spark):
    from silverline.operators.profile import column_profile

    # made-up tables: one with a repeated value and a NULL, one empty
    full = spark.createDataFrame([("a", 1), ("a", None), (None, 3), ("ccc", 3)], "s string, n bigint")
    empty = spark.createDataFrame([], "s string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in column_profile({"full": full, "empty": empty}).collect()}
    assert got == {("full", "s"): (4, 1, 2, 1, 3), ("full", "n"): (4, 1, 2, None, None),
                   ("empty", "s"): (0, 0, 0, None, None)}
