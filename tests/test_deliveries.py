"""Source folders of CSV files and deliveries that arrive over several runs.

All rows are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from silverline.operators.checks import filled_columns
from silverline.operators.deliveries import gold_changes, gold_differences
from silverline.operators.quality import RuleSet
from silverline.operators.runlog import batch_rule_counts, parse_events
from silverline.plans.jobs import release_repaired
from silverline.plans.medallion import UNUSABLE_CHANGES, MedallionJob
from silverline.session import scratch_dir
from silverline.sources.batches import RunFeed
from silverline.sources.events import RunLog
from silverline.sources.raw import CUSTOMER_FIELDS, CsvFolder, read_csv_extract
from silverline.streaming.deliveries import RAW_SCHEMAS, DeliveryIngest
from tests.test_scenarios import RULES, RULES_SCHEMA


def test_csv_values_and_line_numbers_survive_split_files(spark, tmp_path):
    names = [f' "Q{k}", of row\\{k} ' if k % 3 else "" for k in range(400)]
    quoted = ['"' + n.replace('"', '""') + '"' if n else "" for n in names]
    (tmp_path / "a.csv").write_text("id,name,city,mail\r\n" + "".join(f"{k},{q},Ghent\t,\r\n" for k, q in enumerate(quoted)))
    (tmp_path / "b.csv").write_text("id,name,city,mail\n\n7,Short\n8,Long,Lyon,l@mail.test,more")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        rows = read_csv_extract(spark, str(tmp_path), CUSTOMER_FIELDS).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    first = sorted((r for r in rows if r["source_file"].endswith("a.csv")), key=lambda r: r["line_no"])
    assert [tuple(r)[1:] for r in first] == [(k + 2, str(k), n or None, "Ghent\t", None) for k, n in enumerate(names)]
    assert sorted(tuple(r)[1:] for r in rows if r["source_file"].endswith("b.csv")) == [
        (3, "7", "Short", None, None), (4, "8", "Long", "Lyon", "l@mail.test")]


def test_medallion_run_on_a_csv_folder(spark, tmp_path):
    (tmp_path / "cdc").mkdir()
    (tmp_path / "customers_may.csv").write_text("id,name,city,mail\n1,\"Roe, Kim\",Oslo,\n2,,Bonn,\n")
    (tmp_path / "orders.csv").write_text("id,customer,amount,city\n70,1,\"1,250.00\",Oslo\n71,1,4.5,Oslo\n72,1,four,Oslo\n")
    (tmp_path / "cdc" / "x.csv").write_text("id,name,city,mail,type,seq\n5,\"A \"\"B\"\"\",Rome,,INSERT,3\n6,C,Rome,,INSERT,\n")
    sources = CsvFolder(spark, str(tmp_path), spark.createDataFrame(RULES, RULES_SCHEMA))
    job = MedallionJob(spark, str(tmp_path), scratch_dir(spark, "test-csv"), sources=sources)
    job.run()
    tables = job.tables()
    assert [(r["customer_name"], r["order_count"], r["total_amount"]) for r in tables["customer_order_summary"].collect()] == [
        ("Roe, Kim", 2, Decimal("1254.50"))]
    assert [(r["order_id"], r["_line_no"]) for r in tables["orders_rejected"].collect()] == [(72, 4)]
    assert [r["customer_name"] for r in tables["customers_current"].collect()] == ['A "B"']
    assert [r["customer_id"] for r in job.store.read(UNUSABLE_CHANGES).collect()] == [6]
    filled = {(r["table_name"], r["column_name"]): (r["row_count"], r["filled"]) for r in filled_columns(tables).collect()}
    assert filled["customers_bronze", "customer_name"] == (2, 1)
    assert not any(column.startswith("_") for _, column in filled)


def test_deliveries_over_several_runs(spark, tmp_path):
    """Orders may come before their customer; a failed or repeated run adds nothing twice."""
    folders = {e: str(tmp_path / e) for e in RAW_SCHEMAS}
    rules = spark.createDataFrame(RULES, RULES_SCHEMA)
    root = scratch_dir(spark, "test-deliveries")

    def deliver(entity, rows):
        rows = [(f"{entity}.csv", k, *r) for k, r in enumerate(rows)]
        spark.createDataFrame(rows, RAW_SCHEMAS[entity]).coalesce(1).write.mode("append").parquet(folders[entity])

    def gold():
        job = DeliveryIngest(spark, root, rules)
        job.run(folders["customers"], folders["orders"])
        return sorted((r["customer_id"], r["order_count"], r["total_amount"])
                      for r in job.table("customer_order_summary").collect())

    deliver("customers", [("3", "Ann", "Oslo", None), (None, "No id", "Oslo", None)])
    deliver("orders", [("1", "3", "2.50", None), ("2", "4", "8.00", None)])
    assert gold() == [(3, 1, Decimal("2.50"))]
    deliver("customers", [("4", "Bo", None, None), ("3", "Ann", "Oslo", None)])
    deliver("orders", [("1", "3", "2.50", None), ("3", "3", "bad", None)])
    expected = [(3, 2, Decimal("5.00")), (3, 2, Decimal("5.00")), (4, 1, Decimal("8.00"))]
    assert gold() == expected
    assert gold() == expected
    # a batch that is logged again under another run still counts once
    deliver("orders", [("4", None, "1.00", None), ("5", "3", "1.00", None)])
    log = RunLog(spark, f"{root}/log")
    job = DeliveryIngest(spark, root, rules, log)
    job.run(folders["customers"], folders["orders"], "r1")
    batch = f"{job.batches['orders'].root}/{job.batches['orders'].names()[-1]}"
    log.batch_rules("r2", batch, spark.read.parquet(f"{batch}/rules").collect())
    assert {r["rule_name"]: tuple(r)[:2] + tuple(r)[3:] for r in batch_rule_counts(parse_events(log.read())).collect()} == {
        "valid_order_id": ("r1", "orders_silver", 2, 0), "valid_customer_id": ("r1", "orders_silver", 1, 1),
        "valid_amount": ("r1", "orders_silver", 2, 0)}
    job = DeliveryIngest(spark, root, rules)
    assert (job.table("customers_rejected").count(), job.table("orders_rejected").count()) == (1, 2)


def test_a_withdrawn_delivery_leaves_until_it_comes_again(spark, tmp_path):
    """All tables return to their old rows when the withdrawn files are delivered again."""
    folders = {e: str(tmp_path / e) for e in RAW_SCHEMAS}
    job = DeliveryIngest(spark, scratch_dir(spark, "test-withdrawal"), spark.createDataFrame(RULES, RULES_SCHEMA))
    files = {
        "c1": ("customers", [("1", "Ann", "Oslo", None), ("2", "Bo", "Rome", None)]),
        "c2": ("customers", [("1", "ANN", "Oslo", None), ("3", None, "Rome", None)]),
        "o1": ("orders", [("10", "1", "5.00", None), ("11", "x", "1.00", None)]),
        "o2": ("orders", [("12", "1", "2.00", None), ("13", "2", "4.00", None)]),
    }

    def deliver(*names):
        for name in names:
            entity, rows = files[name]
            spark.createDataFrame([(name, k, *r) for k, r in enumerate(rows)], RAW_SCHEMAS[entity]).coalesce(1).write.mode(
                "append").parquet(folders[entity])
        job.run(folders["customers"], folders["orders"])

    def tables():
        names = ("customers_silver", "customers_rejected", "orders_silver", "orders_rejected", "customer_order_summary")
        return {n: sorted(map(str, job.table(n).drop("_ingested_at").collect())) for n in names}

    deliver("c1", "o1")
    small = tables()
    deliver("c2", "o2")
    full, gold = tables(), job.table("customer_order_summary")
    job.withdraw(["c2", "o2"])
    assert tables() == small
    changed = {r["customer_id"]: tuple(r)[1:] for r in gold_differences(gold, job.table("customer_order_summary")).collect()}
    assert changed == {1: (2, 1, 2, 1, Decimal("7.00"), Decimal("5.00")), 2: (1, 1, 1, 0, Decimal("4.00"), Decimal("0.00"))}
    job.run(folders["customers"], folders["orders"])
    assert tables() == small
    deliver("c2", "o2")
    assert tables() == full
    job.withdraw(["c2", "o2"])
    job.withdraw(["no such file"])
    assert tables() == small
    job.withdraw(["c1", "o1"])
    assert not any(tables().values())


def test_a_second_repair_releases_nothing(spark, tmp_path):
    (tmp_path / "cdc").mkdir()
    (tmp_path / "customers.csv").write_text("id,name,city,mail\n1,Ann,Oslo,\n2,,Oslo,\n2,,,b@mail.test\n3,,Rome,\n4,,Rome,\n")
    (tmp_path / "orders.csv").write_text("id,customer,amount,city\n70,2,5,Oslo\n")
    (tmp_path / "cdc" / "x.csv").write_text("id,name,city,mail,type,seq\n2, Bo ,Bergen,,INSERT,1\n3,,Rome,,INSERT,1\n4,D,Rome,,DELETE,1\n")
    rules = spark.createDataFrame(RULES, RULES_SCHEMA)
    job = MedallionJob(spark, str(tmp_path), scratch_dir(spark, "test-repair"), sources=CsvFolder(spark, str(tmp_path), rules))
    job.run()
    released = release_repaired(job.store, RuleSet.from_table(rules, "customers"))
    five = Decimal("5.00")
    assert sorted(map(tuple, released.collect()), key=str) == [
        (2, "Bo", "Bergen", "b@mail.test", "NO", "customer_name, city", 1, five),
        (2, "Bo", "Oslo", None, "NO", "customer_name", 1, five)]
    for again in range(2):
        counts = {t: df.count() for t, df in job.tables().items()}
        assert [counts[t] for t in ("customers_bronze", "customers_silver", "customers_rejected", "customer_order_summary")] == [5, 3, 2, 3]
        assert release_repaired(job.store, RuleSet.from_table(rules, "customers")).count() == 0


def test_a_feed_takes_each_run_once(spark):
    feed = RunFeed(spark, scratch_dir(spark, "test-feed"))
    runs = spark.createDataFrame([("a",), ("b",), ("b",)], "update_id string")
    rows = spark.createDataFrame([("b", 1), ("b", 2), ("c", 3)], "update_id string, n int")
    feed.append(runs, rows)
    feed.append(runs, rows)
    assert sorted(r["n"] for r in feed.read().collect()) == [1, 2]
    feed.append(runs.union(spark.createDataFrame([("c",)], "update_id string")), rows)
    assert sorted(r["n"] for r in feed.read().collect()) == [1, 2, 3]


def test_a_small_delivery_rewrites_only_its_customers_part_of_gold(spark, tmp_path):
    folders = {e: str(tmp_path / e) for e in RAW_SCHEMAS}
    job = DeliveryIngest(spark, scratch_dir(spark, "test-gold-parts"), spark.createDataFrame(RULES, RULES_SCHEMA))

    def deliver(**rows):
        for entity, lines in rows.items():
            spark.createDataFrame([(f"{entity}.csv", k, *r) for k, r in enumerate(lines)], RAW_SCHEMAS[entity]).coalesce(
                1).write.mode("append").parquet(folders[entity])
        job.run(folders["customers"], folders["orders"])
        files = {f for f in job.table("customer_order_summary").inputFiles()}
        return files, {r["customer_id"]: (r["order_count"], r["total_amount"]) for r in job.table("customer_order_summary").collect()}

    first, gold = deliver(customers=[(str(k), f"N{k}", None, None) for k in range(200)], orders=[("1", "500", "9.00", None)])
    assert set(gold.values()) == {(0, Decimal("0.00"))} and len(gold) == 200
    second, gold = deliver(orders=[("2", "7", "3.00", None)])
    assert len(first - second) == 1 and len(second - first) == 1
    assert gold.pop(7) == (1, Decimal("3.00")) and set(gold.values()) == {(0, Decimal("0.00"))} and len(gold) == 199
    third, gold = deliver(customers=[("500", "Late", None, None)])
    assert len(third - second) == 1 and gold[500] == (1, Decimal("9.00"))


def shuffled_rows(plan) -> int:
    """Rows that an executed plan, run without adaptive execution, wrote to shuffles."""
    own = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    return (own.get().value() if own.isDefined() else 0) + sum(shuffled_rows(children.apply(k)) for k in range(children.size()))


def test_gold_changes_shuffle_rows_once_however_many_runs_read_them(spark):
    runs = [("p", f"r{k:02}", k, f"r{k + 1:02}" if k < 39 else None) for k in range(40)]
    files = [(r[1], f) for r in runs for f in (("c", "o") if r[2] % 2 else ("c",))]  # every other run reads the orders
    customers = spark.range(300).selectExpr("id customer_id", "'N' customer_name", "null city", "'NO' region", "'c' _source_file")
    orders = spark.range(300).selectExpr("id customer_id", "cast(2.5 as decimal(10,2)) amount", "'o' _source_file")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        changes = gold_changes(spark.createDataFrame(runs, "pipeline_name string, update_id string, started_at int, next_update_id string"),
                               spark.createDataFrame(files, "update_id string, source_file string"), customers, orders)
        rows = changes.collect()
        assert shuffled_rows(changes._jdf.queryExecution().executedPlan()) < 4000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    none, one = (0, Decimal("0.00")), (1, Decimal("2.50"))
    want = {("r00", *none, 1)} | {(f"r{k:02}", *gold, change) for k in range(1, 40)
                                  for gold, change in ((one, 1 if k % 2 else -1), (none, -1 if k % 2 else 1))}
    assert {tuple(r)[1:2] + tuple(r)[6:] for r in rows if r["customer_id"] == 7} == want
    assert len(rows) == 300 * len(want)
