"""Table checks and data contracts.

Checks return a DataFrame with one row per check instead of printing and
exiting, so they can be stored, joined and reported. Every count needed by a
group of checks is computed by one union of single-row aggregates and a single
action; only the handful of result rows reach the driver. A table that cannot
be read, or a check that cannot run, is a failed check.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

CHECK_SCHEMA = "check string, subject string, actual bigint, expected string, passed boolean"

TableSource = Callable[[], DataFrame]

#: What Spark raises for a table that is missing or whose files cannot be read.
UNREADABLE = (PySparkException, Py4JJavaError)


def resolve(tables: Mapping[str, TableSource]) -> dict[str, DataFrame | None]:
    """Plan every table; a table that cannot be planned (missing, unreadable) maps to None."""
    out: dict[str, DataFrame | None] = {}
    for name, source in tables.items():
        try:
            df = source()
            df.schema  # forces analysis of the plan
            out[name] = df
        except UNREADABLE:
            out[name] = None
    return out


def _rows_of_readable(parts: Mapping[str, DataFrame]) -> list[Row]:
    """Rows of all parts from one job or, when a part cannot be read, of each part that can."""
    try:
        return reduce(DataFrame.unionByName, parts.values()).collect() if parts else []
    except UNREADABLE:
        rows = []
        for part in parts.values():
            try:
                rows += part.collect()
            except UNREADABLE:
                continue
        return rows


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """(table_name, row_count) for each table in one job; NULL for unreadable tables."""
    parts = [
        (df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
         if df is not None else
         spark.createDataFrame([(name, None)], "table_name string, row_count bigint"))
        for name, df in tables.items()
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return reduce(DataFrame.unionByName, parts)


def expected_counts(spark: SparkSession, tables: Mapping[str, DataFrame | None],
                    expected: Mapping[str, int]) -> DataFrame:
    """Each expectation with its actual count; passes only on an exact match."""
    parts = {t: row_counts(spark, {t: tables.get(t)}) for t in expected}
    counts = {r["table_name"]: r["row_count"] for r in _rows_of_readable(parts)}
    rows = [(t, int(e) if e is not None else None, counts.get(t),
             counts.get(t) is not None and e is not None and counts.get(t) == int(e))
            for t, e in expected.items()]
    return spark.createDataFrame(rows, "table_name string, expected bigint, actual bigint, passed boolean")


def health_checks(spark: SparkSession, tables: Mapping[str, DataFrame | None],
                  filled: Sequence[str] = ("customers_bronze", "orders_bronze", "customers_current"),
                  gold: str = "customer_order_summary",
                  silver: Sequence[str] = ("customers_silver", "orders_silver"),
                  quarantines: Sequence[str] = ("customers_rejected", "orders_rejected")) -> DataFrame:
    """Operational checks after a medallion run (see module docstring)."""
    parts = {}
    for name, df in tables.items():
        if df is None:
            continue
        crit = (F.count_if(F.col("rejection_severity") == "critical") if name in quarantines
                and "rejection_severity" in df.columns else F.lit(None).cast("bigint"))
        parts[name] = df.agg(F.count(F.lit(1)).alias("n"), crit.alias("crit")).select(
            F.lit(name).alias("t"), "n", F.col("crit").cast("bigint"))
    stats = dict.fromkeys(tables, (None, None)) | {r["t"]: (r["n"], r["crit"]) for r in _rows_of_readable(parts)}
    rows = []
    for name in tables:
        n = stats[name][0]
        rows.append(("readable", name, n, "table can be read", n is not None))
    for name in filled:
        n = stats.get(name, (None, None))[0]
        rows.append(("has_rows", name, n, "> 0", n is not None and n > 0))
    g = stats.get(gold, (None, None))[0]
    s = [stats.get(x, (None, None))[0] for x in silver]
    silver_empty = all(x == 0 for x in s)
    rows.append(("gold_has_rows", gold, g, "> 0 unless both silver tables are empty",
                 g is not None and None not in s and (g > 0 or silver_empty)))
    for name in quarantines:
        crit = stats.get(name, (None, None))[1]
        rows.append(("no_critical_rejects", name, crit, "= 0", crit is not None and crit == 0))
    return spark.createDataFrame(rows, CHECK_SCHEMA)


# --- contracts --------------------------------------------------------------------------------

@dataclass(frozen=True)
class ContractColumn:
    name: str
    type: str
    nullable: bool


@dataclass(frozen=True)
class ContractRule:
    description: str
    sql: str
    expect: str


@dataclass(frozen=True)
class Contract:
    table_name: str
    version: str
    owner: str
    consumer: str
    columns: tuple[ContractColumn, ...]
    rules: tuple[ContractRule, ...]

    @classmethod
    def from_row(cls, r) -> Contract:
        return cls(
            r["table_name"], r["version"], r["owner"], r["consumer"],
            tuple(ContractColumn(c["name"], c["type"], bool(c["nullable"])) for c in (r["columns"] or [])),
            tuple(ContractRule(x["description"], x["sql"], x["expect"]) for x in (r["rules"] or [])),
        )


def load_contracts(contracts_df: DataFrame) -> list[Contract]:
    """Contracts are configuration: a few rows, read on the driver."""
    return [Contract.from_row(r) for r in contracts_df.collect()]


# Contract type names and the Spark type names they accept.
CONTRACT_TYPES = {
    "integer": ("int",),
    "long": ("bigint",),
    "string": ("string",),
    "decimal": None,  # any decimal(p,s)
    "timestamp": ("timestamp",),
    "boolean": ("boolean",),
    "date": ("date",),
    "double": ("double",),
}


def _type_ok(contract_type: str, actual: str | None) -> bool:
    if actual is None:
        return False
    if contract_type == "decimal":
        return actual.startswith("decimal(")
    accepted = CONTRACT_TYPES.get(contract_type)
    return accepted is not None and actual in accepted


def contract_columns(spark: SparkSession, contracts: Sequence[Contract],
                     tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """Each contract column with whether its table has a column of exactly that name."""
    rows = []
    for c in contracts:
        df = tables.get(c.table_name)
        names = set(df.columns) if df is not None else set()
        rows += [(c.table_name, col.name, col.name in names) for col in c.columns]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def contract_strict(spark: SparkSession, contracts: Sequence[Contract],
                    tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """Presence, type and NULL checks per contract column (one aggregate per table)."""
    rows = []
    for c in contracts:
        df = tables.get(c.table_name)
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields} if df is not None else {}
        present = [col for col in c.columns if col.name in types]
        nulls: dict[str, int] = {}
        if df is not None and present:
            agg = df.agg(*[F.count_if(F.col(f"`{col.name}`").isNull()).alias(f"c{i}") for i, col in enumerate(present)])
            r = agg.first()
            nulls = {col.name: r[f"c{i}"] for i, col in enumerate(present)}
        for col in c.columns:
            actual = types.get(col.name)
            n = nulls.get(col.name) if actual is not None else None
            nullable_ok = actual is not None and (col.nullable or (n is not None and n == 0))
            rows.append((c.table_name, col.name, col.type, actual, _type_ok(col.type, actual), n, nullable_ok))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, contract_type string, actual_type string, type_ok boolean, "
              "null_count bigint, nullable_ok boolean")


EXPECT_PATTERN = re.compile(r"^\s*(>=|<=|<>|!=|==|>|=|<)\s*(-?[0-9]+)\s*$")


def evaluate_expectation(actual: int | None, expect: str) -> str:
    """``passed``, ``violated`` or ``error`` for one scalar result against ``'<op> <int>'``."""
    m = EXPECT_PATTERN.match(expect or "")
    if not m or m.group(1) not in (">", "=", "<"):
        return "error"
    if actual is None:
        return "violated"
    op, bound = m.group(1), int(m.group(2))
    ok = actual > bound if op == ">" else actual == bound if op == "=" else actual < bound
    return "passed" if ok else "violated"


def _named_columns(df: DataFrame, queries: Sequence[str]) -> DataFrame:
    """The columns that some query mentions by name; all of them where a query may mean all with ``*``."""
    text = " ".join(re.sub(r"(?i)count\(\s*\*\s*\)", "", q) for q in queries).lower()
    return df if "*" in text else df.select(*[f"`{c}`" for c in df.columns if c.lower() in text])


def _scalars(spark: SparkSession, queries: Sequence[str]) -> list[int | None]:
    """First value of each query, all from one job; a query that cannot run gives None."""
    def run(parts: Sequence[str]) -> list:
        return list(spark.sql("SELECT " + ", ".join(f"({q}\n)" for q in parts)).first())

    def planned(query: str) -> bool:
        try:
            return bool(spark.sql(f"SELECT ({query}\n)").columns)
        except PySparkException:
            return False

    sound = [k for k, q in enumerate(queries) if planned(q)]
    found: dict[int, int | None] = {}
    try:
        found = dict(zip(sound, run([queries[k] for k in sound]))) if sound else {}
    except UNREADABLE:
        for k in sound:  # one of them fails on the data: find out which
            try:
                found[k] = run([queries[k]])[0]
            except UNREADABLE:
                continue
    return [None if found.get(k) is None else int(found[k]) for k in range(len(queries))]


def contract_rules(spark: SparkSession, contracts: Sequence[Contract],
                   tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """Run each contract rule's scalar SQL and compare with its expectation.

    The table is bound by a temporary view whose name replaces the literal text
    ``{table}``; no other brace is touched, so regular expressions such as
    ``[a-z]{2,}`` survive. A query that fails reports NULL and is violated. All rules run in
    one job, and those of a table share one reading of the columns that they name.
    """
    shared, views = [], {}
    for c in contracts:
        df = tables.get(c.table_name)
        if df is not None and c.rules:
            views[c.table_name] = f"contract_{re.sub('[^A-Za-z0-9_]', '_', c.table_name)}_{uuid.uuid4().hex[:12]}"
            shared.append(_named_columns(df, [r.sql for r in c.rules]).persist())
            shared[-1].createOrReplaceTempView(views[c.table_name])
    rules = [(c.table_name, r) for c in contracts for r in c.rules]
    known = [k for k, (table, _) in enumerate(rules) if table in views]
    actual = dict(zip(known, _scalars(spark, [rules[k][1].sql.replace("{table}", views[rules[k][0]]) for k in known])))
    for df, view in zip(shared, views.values()):
        spark.catalog.dropTempView(view)
        df.unpersist()
    rows = [(table, r.description, actual.get(k), r.expect, evaluate_expectation(actual.get(k), r.expect))
            for k, (table, r) in enumerate(rules)]
    return spark.createDataFrame(
        rows, "table_name string, description string, actual bigint, expect string, status string")


def contract_checks(spark: SparkSession, contracts: Sequence[Contract],
                    tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """Contract column and rule results in the common check shape."""
    cols = contract_columns(spark, contracts, tables).select(
        F.lit("column_present").alias("check"),
        F.concat_ws(".", "table_name", "column_name").alias("subject"),
        F.col("present").cast("bigint").alias("actual"),
        F.lit("column exists").alias("expected"),
        F.col("present").alias("passed"),
    )
    rules = contract_rules(spark, contracts, tables).select(
        F.lit("contract_rule").alias("check"),
        F.concat_ws(": ", "table_name", "description").alias("subject"),
        "actual",
        F.col("expect").alias("expected"),
        (F.col("status") == "passed").alias("passed"),
    )
    return cols.unionByName(rules)


def filled_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and non-NULL values per table and column, hidden columns (``_``) left out; one aggregate per table."""
    parts = []
    for name, df in tables.items():
        columns = [c for c in df.columns if not c.startswith("_")]
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in columns])
        parts.append(counts.unpivot("_rows", columns, "column_name", "filled").select(
            F.lit(name).alias("table_name"), "column_name", F.col("_rows").alias("row_count"), "filled"))
    return reduce(DataFrame.unionByName, parts)
