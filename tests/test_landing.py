"""Landed-file parsing against a plain-Python parser, plus small made-up files."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from silverline.functions.csvtext import file_lines, first_line, line_count
from silverline.operators import landing as L
from silverline.session import scratch_dir
from silverline.streaming.landing import BRONZE, RESCUED, SILVER, LandingIngest

AMOUNT = re.compile(r"^[+-]?[0-9]{1,8}(\.[0-9]+)?$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def split_line(line: str) -> list[str | None]:
    """Commas outside double quotes split; quotes are dropped; empty is NULL."""
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return [f if f != "" else None for f in fields]


def typed_amount(v):
    if v is None or not AMOUNT.match(v):
        return None
    d = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal("100000000") else None


def typed_date(v):
    if v is None or not DATE.match(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def brute_force(arrivals):
    first = {}
    for path, at, content in arrivals:
        if path not in first or (at, content) < first[path]:
            first[path] = (at, content)
    rows = []
    for path, (at, content) in first.items():
        pieces = content.split("\n")
        # a CR is dropped only where an LF follows it
        lines = [x[:-1] if x.endswith("\r") and i < len(pieces) - 1 else x for i, x in enumerate(pieces)]
        if lines and lines[-1] == "":
            lines = lines[:-1]
        header = split_line(lines[0]) if lines else []
        for line in lines[1:]:
            fields = split_line(line)
            value = {}
            for c in ("order_id", "customer_id", "amount", "order_date"):
                value[c] = fields[header.index(c)] if c in header and header.index(c) < len(fields) else None
            amount, date = typed_amount(value["amount"]), typed_date(value["order_date"])
            bad = {}
            if value["amount"] is not None and amount is None:
                bad["amount"] = value["amount"]
            if value["order_date"] is not None and date is None:
                bad["order_date"] = value["order_date"]
            rows.append((value["order_id"], value["customer_id"], amount, date,
                         json.dumps(bad, separators=(",", ":"), ensure_ascii=False) if bad else None))
    return rows


def _key(r):
    return tuple("" if x is None else str(x) for x in r)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_python_parser(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    if not os.path.isdir(sf_dir):
        pytest.skip(f"{folder} is not present")
    table = pq.read_table(os.path.join(sf_dir, "landing_files.parquet")).to_pylist()
    expected = brute_force([(r["file_path"], r["arrived_at"], r["content"]) for r in table])
    arrivals = L.with_positions(spark.read.parquet(os.path.join(sf_dir, "landing_files.parquet")))
    files = L.first_arrivals(arrivals)
    got = L.parse_arrivals(arrivals, files, L.widen_columns([], files)).select(
        "order_id", "customer_id", "amount", "order_date", "_rescued_data").collect()
    assert sorted(map(_key, map(tuple, got))) == sorted(map(_key, expected))


ARRIVAL = "file_path string, arrived_at timestamp, content string"


def _arrivals(spark, rows):
    return spark.createDataFrame(rows, ARRIVAL)


def test_small_files_bind_by_header_and_rescue(spark, tmp_path):
    t0 = dt.datetime(2025, 1, 1, 12, 0)
    # made-up landed files: CRLF ends, reordered and widened headers, quoted commas, a header-only file
    files = _arrivals(spark, [
        ("a.csv", t0, "order_id,customer_id,amount,order_date\r\nO1,C1,10.005,2025-01-01\r\nO2,C2,n/a,2024-02-30\r\n"),
        ("b.csv", t0 + dt.timedelta(hours=1), 'amount,order_id,region,customer_id,order_date\n"1,234.50",O3,NORTH,C3,2025-01-02\n,,,,'),
        ("c.csv", t0 + dt.timedelta(hours=2), "order_id,customer_id,amount,order_date,channel\n"),
        ("e.csv", t0 + dt.timedelta(hours=3), ""),
        ("a.csv", t0 + dt.timedelta(days=3), "order_id,customer_id,amount,order_date\nO9,C9,1.00,2025-01-05\n"),
    ])
    files.write.parquet(str(tmp_path / "arrivals"))
    files = L.with_positions(spark.read.parquet(str(tmp_path / "arrivals")))
    first = L.first_arrivals(files)
    columns = L.widen_columns([], first)
    assert columns == ["order_id", "customer_id", "amount", "order_date", "region", "channel"]
    rows = {r["order_id"]: r for r in L.parse_arrivals(files, first, columns).collect()}
    assert set(rows) == {"O1", "O2", "O3", None}
    assert rows["O1"]["amount"] == Decimal("10.01") and rows["O1"]["_rescued_data"] is None
    assert rows["O2"]["amount"] is None and rows["O2"]["order_date"] is None
    assert rows["O2"]["_rescued_data"] == '{"amount":"n/a","order_date":"2024-02-30"}'
    assert rows["O3"]["_rescued_data"] == '{"amount":"1,234.50"}' and rows["O3"]["region"] == "NORTH"
    assert rows[None]["_rescued_data"] is None  # empty line of fields: nothing rescued, dropped later
    audit = {(r["file_path"], r["status"]): (r["data_lines"], r["rescued"], r["dropped"])
             for r in L.file_audit(files, L.parse_arrivals(files, first, columns, keep_file=True)).collect()}
    assert audit == {("a.csv", "ingested"): (2, 1, 0), ("b.csv", "ingested"): (2, 1, 1),
                     ("c.csv", "ingested"): (0, 0, 0), ("a.csv", "ignored"): (1, 0, 0),
                     ("e.csv", "ingested"): (0, 0, 0)}
    assert {r["file_path"]: r["header_columns"] for r in first.collect()}["e.csv"] == 0
    drift = {r["file_path"]: (r["added_columns"], r["removed_columns"]) for r in L.schema_drift(first).collect()}
    assert drift == {"b.csv": (["region"], []), "c.csv": (["channel"], ["region"]),
                     "e.csv": ([], ["amount", "channel", "customer_id", "order_date", "order_id"])}


def test_lines_are_counted_as_they_are_cut(spark):
    # made-up contents with mixed, missing and repeated line ends
    contents = ["", "\n", "a", "a\n", "a\r\n", "a\r", "a\r\r\nb", "a,b\n\n", "a\r\n\r\n", "\nx", "h\r\n1\r\n2", None]
    lines = file_lines("content")
    for r in spark.createDataFrame([(c,) for c in contents], "content string").select(
            "content", F.element_at(lines, 1).alias("first"), F.size(lines).alias("count"),
            first_line("content").alias("first_found"), line_count("content").alias("counted")).collect():
        assert (r["first_found"], r["counted"]) == (r["first"], r["count"]), repr(r["content"])


def test_arrivals_of_one_parquet_file_are_parsed_by_many_tasks(spark, tmp_path):
    # made-up landed files, one of them long
    header, t0 = "order_id,customer_id,amount,order_date\n", dt.datetime(2025, 1, 1)
    rows = [(f"{k}.csv", t0, header + "".join(f"O{k}-{i},C1,1.00,2025-01-01\n" for i in range(n)))
            for k, n in enumerate([3, 0, 1, 5000, 1000, 1001])]
    _arrivals(spark, rows).coalesce(1).write.parquet(str(tmp_path / "arrivals"))
    arrivals = L.with_positions(spark.read.parquet(str(tmp_path / "arrivals")))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        parsed = L.parse_arrivals(arrivals, L.first_arrivals(arrivals), L.DECLARED_COLUMNS).select(
            "order_id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert sorted(r["order_id"] for r in parsed) == sorted(
        f"O{k}-{i}" for k, n in enumerate([3, 0, 1, 5000, 1000, 1001]) for i in range(n))
    assert len({r["task"] for r in parsed}) > 1
    assert len({r["task"] for r in parsed if r["order_id"].startswith("O3-")}) > 1


def exchanged_columns(plan) -> list[str]:
    """The names of the columns that the exchanges of a physical plan move."""
    own = re.findall(r"(\w+)#", plan.output().mkString(",")) if plan.nodeName() == "Exchange" else []
    return own + [c for k in range(plan.children().size()) for c in exchanged_columns(plan.children().apply(k))]


def test_contents_are_not_moved_before_parsing(spark, sf_dir):
    """No exchange moves whole contents. Choosing the first arrivals moves no text at all; parsing deals it out once, in packs of lines."""
    arrivals = L.with_positions(spark.read.parquet(os.path.join(sf_dir, "landing_files.parquet")))
    files = L.first_arrivals(arrivals)
    rows = L.parse_arrivals(arrivals, files, L.DECLARED_COLUMNS, keep_file=True)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df, packs in ((files, 0), (rows, 1), (L.file_audit(arrivals, rows), 1)):
            moved = exchanged_columns(df._jdf.queryExecution().executedPlan().initialPlan())
            assert "file_path" in moved and not {"content", "_lines", "_text"} & set(moved)
            assert moved.count("_texts") == packs
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_incremental_runs_equal_one_run(spark, tmp_path):
    t0 = dt.datetime(2025, 1, 1, 12, 0)
    batches = [
        [("a.csv", t0, "order_id,customer_id,amount,order_date\nO1,C1,1.00,2025-01-01\nO2,C2,bad,2025-01-01\n")],
        [("b.csv", t0 + dt.timedelta(days=40), "order_id,customer_id,amount,order_date,region\nO3,C3,2.00,2025-01-02,EAST\n"),
         ("a.csv", t0 + dt.timedelta(days=41), "order_id,customer_id,amount,order_date\nO8,C8,8.00,2025-01-01\n")],
        [("c.csv", t0 + dt.timedelta(days=80), "order_id,customer_id,amount,order_date\n,C4,4.00,2025-03-01\n")],
    ]
    src = str(tmp_path / "incoming")
    state = scratch_dir(spark, "test-landing")
    for i, rows in enumerate(batches):
        _arrivals(spark, rows).write.parquet(f"{src}/batch={i}")
        LandingIngest(spark, state).run(src)  # a new job object each time: a restart
    job = LandingIngest(spark, state)
    assert job.columns() == ["order_id", "customer_id", "amount", "order_date", "region", "channel"]
    bronze = {r["order_id"]: r["region"] for r in job.table(BRONZE).collect()}
    assert bronze == {"O1": None, "O2": None, "O3": "EAST", None: None}  # O8: path seen before
    assert sorted(r["order_id"] for r in job.table(SILVER).collect()) == ["O1", "O3"]
    assert [r["order_id"] for r in job.table(RESCUED).collect()] == ["O2"]
    counts = {r["table_name"]: r["row_count"] for r in job.row_counts().collect()}
    assert counts["dropped_null_order_id"] == 1
    # a header name nobody declared joins the table when first seen; earlier rows have NULL there
    extra = [("d.csv", t0 + dt.timedelta(days=90), "order_id,customer_id,amount,order_date,coupon\nO5,C5,5.00,2025-03-02,SPRING\n")]
    _arrivals(spark, extra).write.parquet(f"{src}/batch=9")
    LandingIngest(spark, state).run(src)
    job = LandingIngest(spark, state)
    assert job.columns()[-1] == "coupon"
    coupons = {r["order_id"]: r["coupon"] for r in job.table(BRONZE).collect()}
    assert coupons == {"O1": None, "O2": None, "O3": None, None: None, "O5": "SPRING"}
    # a rerun with nothing new changes nothing
    LandingIngest(spark, state).run(src)
    assert LandingIngest(spark, state).table(BRONZE).count() == 5


def brute_force_files(arrivals):
    """Per first arrival: header list and parsed rows (with rescue), in plain Python."""
    first = {}
    for path, at, content in arrivals:
        if path not in first or (at, content) < first[path]:
            first[path] = (at, content)
    out = {}
    for path, (at, content) in first.items():
        pieces = content.split("\n")
        lines = [x[:-1] if x.endswith("\r") and i < len(pieces) - 1 else x for i, x in enumerate(pieces)]
        if lines and lines[-1] == "":
            lines = lines[:-1]
        header = split_line(lines[0]) if lines else []
        rows = []
        for line in lines[1:]:
            fields = split_line(line)
            v = {c: (fields[header.index(c)] if c in header and header.index(c) < len(fields) else None)
                 for c in ("order_id", "customer_id", "amount", "order_date", "region")}
            amount, date = typed_amount(v["amount"]), typed_date(v["order_date"])
            rescued = (v["amount"] is not None and amount is None) or (v["order_date"] is not None and date is None)
            rows.append({**v, "amount": amount, "order_date": date, "rescued": rescued})
        out[path] = (at, header, rows)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audits_match_python(spark, data_root, folder):
    from collections import Counter, defaultdict

    from silverline.plans import catalog

    sf_dir = os.path.join(data_root, folder)
    if not os.path.isdir(sf_dir):
        pytest.skip(f"{folder} is not present")
    table = pq.read_table(os.path.join(sf_dir, "landing_files.parquet")).to_pylist()
    arrivals = [(r["file_path"], r["arrived_at"].replace(tzinfo=None), r["content"]) for r in table]
    files = brute_force_files(arrivals)

    # schema registry: first sighting (smallest path on a tie) and file count per header name
    registry = {}
    for path, (at, header, _) in files.items():
        for name in set(h for h in header if h is not None):
            first_at, first_file, n = registry.get(name, (at, path, 0))
            if (at, path) < (first_at, first_file):
                first_at, first_file = at, path
            registry[name] = (first_at, first_file, n + 1)
    got = {r["column_name"]: (r["first_seen_at"], r["first_file"], r["files"])
           for r in catalog.schema_registry(spark, sf_dir).collect()}
    assert got == registry

    # drift: header set differs from the previous file's, files ordered by arrival then path
    ordered = sorted(files.items(), key=lambda kv: (kv[1][0], kv[0]))
    drift = {}
    for (_, (_, prev, _)), (path, (_, header, _)) in zip(ordered, ordered[1:]):
        a, b = {h for h in header if h is not None}, {h for h in prev if h is not None}
        if a != b:
            drift[path] = (sorted(a - b), sorted(b - a))
    got = {r["file_path"]: (list(r["added_columns"]), list(r["removed_columns"]))
           for r in catalog.schema_drift_alerts(spark, sf_dir).collect()}
    assert got == drift

    # file audit: one row per distinct arrival
    first_at = {p: v[0] for p, v in files.items()}
    audit = {}
    for path, at, content in set(arrivals):
        pieces = content.split("\n")
        n_lines = len(pieces) - (1 if pieces[-1] == "" else 0)
        header_n = len(split_line(pieces[0].rstrip("\r") if len(pieces) > 1 else pieces[0])) if n_lines else 0
        if at == first_at[path]:
            rows = files[path][2]
            audit[(path, at)] = ("ingested", header_n, max(n_lines - 1, 0), sum(r["rescued"] for r in rows),
                                 sum(1 for r in rows if r["order_id"] is None and not r["rescued"]))
        else:
            audit[(path, at)] = ("ignored", header_n, max(n_lines - 1, 0), 0, 0)
    got = {(r["file_path"], r["arrived_at"]): (r["status"], r["header_columns"], r["data_lines"], r["rescued"],
                                               r["dropped"])
           for r in catalog.landing_file_audit(spark, sf_dir).collect()}
    assert got == audit

    # late clean orders, duplicates, daily totals
    silver = [(p, at, r) for p, (at, _, rows) in files.items() for r in rows
              if not r["rescued"] and r["order_id"] is not None]
    late = Counter((p, r["order_id"], r["order_date"], (at.date() - r["order_date"]).days)
                   for p, at, r in silver if r["order_date"] is not None and (at.date() - r["order_date"]).days > 30)
    got = Counter((r["file_path"], r["order_id"], r["order_date"], r["days_late"])
                  for r in catalog.landing_late_orders(spark, sf_dir).collect())
    assert got == late
    occ, where = Counter(), defaultdict(set)
    for p, (_, _, rows) in files.items():
        for r in rows:
            if r["order_id"] is not None:
                occ[r["order_id"]] += 1
                where[r["order_id"]].add(p)
    dups = {k: (n, len(where[k])) for k, n in occ.items() if n >= 2}
    got = {r["order_id"]: (r["occurrences"], r["files"]) for r in catalog.landing_duplicate_orders(spark, sf_dir).collect()}
    assert got == dups
    totals = defaultdict(lambda: [0, 0, None])
    for _, _, r in silver:
        t = totals[r["order_date"]]
        t[0] += 1
        if r["amount"] is not None:
            t[1] += 1
            t[2] = (t[2] or 0) + r["amount"]
    from silverline.operators import landing as L
    got = {r["order_date"]: [r["orders"], r["priced_orders"], r["total_amount"]]
           for r in L.daily_totals(catalog.landing_silver(spark, sf_dir)).collect()}
    assert got == {k: v for k, v in totals.items()}


def test_large_file_is_split_across_tasks(spark, tmp_path):
    folder = tmp_path / "big"
    folder.mkdir()
    # a made-up landed file big enough to be read in many splits, plus a small one with another header order
    lines = ["customer_id,order_id,amount,order_date"]
    lines += [f"C{i % 97},O{i},{i % 1000}.{i % 100:02d},2025-01-{1 + i % 28:02d}" for i in range(40_000)]
    lines[12_345] = "C1,O12344,oops,2025-01-01"
    (folder / "big.csv").write_text("\n".join(lines) + "\n")
    (folder / "small.csv").write_text("order_id,amount,customer_id,order_date\nX1,1.00,C1,2025-02-01\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        job = LandingIngest(spark, scratch_dir(spark, "test-big-file"))
        job.run(str(folder), source_format="csv")
        bronze = job.table(BRONZE)
        assert bronze.count() == 40_001
        assert bronze.filter(f"order_id = 'O39999' AND customer_id = 'C{39999 % 97}' AND amount = 999.99").count() == 1
        assert [r["_rescued_data"] for r in job.table(RESCUED).collect()] == ['{"amount":"oops"}']
        assert bronze.filter("order_id = 'X1' AND customer_id = 'C1' AND amount = 1.00").count() == 1
        assert bronze.filter("order_id LIKE 'customer%' OR order_id = 'order_id'").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
