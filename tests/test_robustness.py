"""Long chains, odd quoting, line ends inside values and unreadable tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from silverline.functions.csvtext import split_fields
from silverline.functions.parsing import parse_amount, parse_iso_date, parse_long
from silverline.operators import checks
from silverline.operators.graph import connected_components
from silverline.operators.quality import ORDERS, Rule, RuleSet, judge, rejected_rows, silver_rows
from silverline.operators.quality_reports import reconciliation
from silverline.operators.stats import mad_outliers
from silverline.session import scratch_dir
from silverline.streaming.landing import LandingIngest


def test_long_chain_is_one_component(spark):
    chain = spark.range(5000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    apart = spark.createDataFrame([(9000, 9000), (9100, 9101), (None, 3)], "a bigint, b bigint")
    rows = connected_components(chain.union(apart)).collect()
    assert len(rows) == 5004
    assert {r.component for r in rows if r.node <= 5000} == {0}
    assert {r.node: r.component for r in rows if r.node > 5000} == {9000: 9000, 9100: 9100, 9101: 9100}


@pytest.mark.parametrize("line, fields", [
    ('a,"b,c', ["a", "b,c"]), ('"x,y",,z', ["x,y", None, "z"]), ('a"b,c"d,e', ["ab,cd", "e"]), ("", [None]), ('""', [None]),
    (',"a\x01b,c",', [None, "a\x01b,c", None]), ('"a""b","', ["ab", None])])
def test_fields_of_a_line(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(split_fields("line")).first()[0] == fields


def test_line_of_many_quoted_fields(spark):
    line = ",".join(f'"{k},x"' for k in range(10_000))
    got = spark.createDataFrame([(line,)], "line string").select(split_fields("line")).first()[0]
    assert got == [f"{k},x" for k in range(10_000)]


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n", " "])
def test_line_ends_are_not_part_of_numbers(spark, end):
    row = spark.createDataFrame([(f"77{end}", f"10.00{end}", f"2024-05-06{end}")], "a string, b string, c string")
    assert tuple(row.select(parse_long("a"), parse_amount("b"), parse_iso_date("c")).first()) == (None, None, None)


def test_unreadable_table_leaves_the_others_reported(spark, tmp_path):
    good, bad = str(tmp_path / "good"), tmp_path / "bad"
    spark.range(4).write.parquet(good)
    spark.range(4).coalesce(1).write.parquet(str(bad))
    for part in bad.glob("part-*"):
        part.write_bytes(b"not a table any more")
    for check in bad.glob(".part-*"):
        check.unlink()
    tables = {"good": spark.read.schema("id bigint").parquet(good), "bad": spark.read.schema("id bigint").parquet(str(bad))}
    got = {r.table_name: (r.actual, r.passed) for r in checks.expected_counts(spark, tables, {"good": 4, "bad": 4}).collect()}
    assert got == {"good": (4, True), "bad": (None, False)}
    health = {(r["check"], r["subject"]): r["passed"] for r in checks.health_checks(spark, tables, filled=("good", "bad")).collect()}
    assert health[("readable", "good")] and not health[("readable", "bad")] and not health[("has_rows", "bad")]


def test_rows_on_the_outlier_limit_stay(spark):
    """Median 10.00, deviation 0.09: exactly five deviations is not over the limit."""
    amounts = ["9.91"] * 4 + ["10.00"] * 3 + ["10.09"] * 4 + ["10.45", "10.46"]
    rows = spark.createDataFrame([(1, a) for a in amounts], "k int, v string").select("k", F.col("v").cast("decimal(10,2)").alias("v"))
    assert [str(r.v) for r in mad_outliers(rows, "k", "v").collect()] == ["10.46"]


def test_outliers_with_missing_values_and_keys(spark):
    rows = [(1, v) for v in (1, 2, 3, 4, 5, 6, 7, 8, 90, 90, None)] + [(None, 5)] * 12 + [(2, 1), (2, 900)]
    df = spark.createDataFrame(rows, "k int, v int").select("k", F.col("v").cast("decimal(10,2)").alias("v"))
    got = mad_outliers(df, "k", "v").collect()
    assert [(r.k, int(r.v), r.median_amount, r.mad) for r in got] == [(1, 90, 5.5, 2.5)] * 2


def test_header_names_that_differ_in_case_both_land(spark):
    at = dt.datetime(2024, 5, 1)
    files = spark.createDataFrame([
        ("a.csv", at, "order_id,zone,_ingested_at\n1,north,x\n"),
        ("b.csv", at + dt.timedelta(days=1), "order_id,Zone,z.one\n2,south,y\n")],
        "file_path string, arrived_at timestamp, content string")
    root = scratch_dir(spark, "case-variants")
    job = LandingIngest(spark, f"{root}/state")
    for day, name in enumerate(("a.csv", "b.csv")):
        files.filter(F.col("file_path") == name).write.parquet(f"{root}/in/{day}")
        job.run(f"{root}/in/*")
    table = job.table("orders_autoloader_silver")
    got = {r["order_id"]: r.asDict() for r in table.collect()}
    assert (got["1"]["zone"], got["1"]["Zone_2"], got["1"]["_ingested_at_2"]) == ("north", None, "x")
    assert (got["2"]["zone"], got["2"]["Zone_2"], got["2"]["z.one"]) == (None, "south", "y")


def test_reconciliation_notices_a_lost_row(spark):
    rules = RuleSet("orders", (Rule("orders", "has_id", "order_id IS NOT NULL", "critical", 1),))
    bronze = spark.createDataFrame([(1, "Bonn"), (2, "Bonn"), (None, "Bonn")], "order_id bigint, city string")
    judged = judge(bronze, ORDERS, rules)
    silver, rejected = silver_rows(judged, rules), rejected_rows(judged, ORDERS, rules)

    def audit(table):
        return reconciliation("orders", bronze, judge(table, ORDERS, rules), rejected, rules).first()

    assert audit(silver).balanced
    short = audit(silver.filter("order_id != 2"))
    assert (short.bronze_rows, short.silver_rows, short.rejected_rows, short.balanced) == (3, 1, 1, False)
