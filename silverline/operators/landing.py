"""Landed order files: header-bound parsing, rescue of bad values, file audits.

Input is one row per file arrival, ``(file_path, arrived_at, content)``, where
``content`` is the whole CSV text. Lines and fields are cut with built-in
expressions (see :mod:`silverline.functions.csvtext`), values bind to columns
by header name, and typed columns that fail their pattern become NULL with the
raw text kept in ``_rescued_data`` as JSON.

Only the set of header names ever reaches the driver (to widen the schema);
contents stay in the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.functions.csvtext import file_lines, first_line, line_count, split_fields
from silverline.functions.parsing import parse_amount, parse_iso_date, utc_date
from silverline.operators.cdc import beside_in_key

# Columns typed from hints, in table order; everything else is text.
HINTED_COLUMNS = ("order_id", "customer_id", "amount", "order_date")
# Columns every landing table starts with: the hinted ones plus the text columns the
# order feed is known to carry. Any other header name joins when it is first seen.
DECLARED_COLUMNS = HINTED_COLUMNS + ("region", "channel")
TYPED_COLUMNS = {"amount": "decimal(10,2)", "order_date": "date"}
RESCUE_COLUMN = "_rescued_data"
INGESTED_COLUMN = "_ingested_at"
FILE_COLUMN = "_file_path"
ARRIVED_COLUMN = "_arrived_at"


def _typed(name: str, raw: Column) -> Column:
    if name == "amount":
        return parse_amount(raw, strip_commas=False)
    if name == "order_date":
        return parse_iso_date(raw)
    return raw


#: Lines of one file that are parsed together.
LINES_PER_PACK = 1000
#: Where an arrival's record lies: the file that holds it and its row there.
RECORD = ("_record_file", "_record_row")


def with_positions(arrivals: DataFrame) -> DataFrame:
    """Arrival records read from Parquet files, with the place of each one."""
    return arrivals.select(
        "file_path", "arrived_at", "content", F.col("_metadata.file_path").alias(RECORD[0]),
        F.col("_metadata.row_index").alias(RECORD[1]))


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """The earliest arrival of each path; later arrivals of a path are ignored.

    Gives its time, its record's place, its header and its number of data lines. Contents are
    looked at where they are read: none is moved to choose between arrivals.
    """
    first = F.min(F.struct("arrived_at", *RECORD, "_header", "header_columns", "data_lines"))
    return file_summaries(arrivals).groupBy("file_path").agg(first.alias("_f")).select("file_path", "_f.*")


def parse_arrivals(arrivals: DataFrame, files: DataFrame, columns: Sequence[str], ingested_at: Column | None = None,
                   keep_file: bool = False) -> DataFrame:
    """The data lines of the arrivals that ``files`` names, parsed before they are matched with it."""
    rows = parse_files(arrivals, columns, ingested_at, keep_file, carry=RECORD)
    return rows.join(files.select(*RECORD), list(RECORD), "left_semi").drop(*RECORD)


def with_header(files: DataFrame) -> DataFrame:
    """Add ``_lines`` (array) and ``_header`` (field names of line 1) to files with their whole contents."""
    lines = file_lines("content")
    return files.withColumn("_lines", lines).withColumn("_header", split_fields(F.element_at("_lines", 1)))


def header_columns(files: DataFrame) -> DataFrame:
    """(column_name, first arrival, first path, position) per header name in ``files``."""
    h = files.select("file_path", "arrived_at", F.posexplode("_header").alias("pos", "column_name"))
    return h.filter(F.col("column_name").isNotNull()).groupBy("column_name").agg(
        F.min(F.struct("arrived_at", "file_path", "pos")).alias("_first"),
        F.count_distinct("file_path").alias("files"),
    )


def widen_columns(known: Sequence[str], files: DataFrame) -> list[str]:
    """The known column list plus header names not yet known, in order first seen."""
    seen = header_columns(files).select("column_name", "_first").collect()
    new = sorted(
        (r for r in seen if r["column_name"] not in known),
        key=lambda r: (r["_first"]["arrived_at"], r["_first"]["file_path"], r["_first"]["pos"]),
    )
    base = list(known) if known else list(DECLARED_COLUMNS)
    return base + [r["column_name"] for r in new if r["column_name"] not in base]


def stored_names(columns: Sequence[str]) -> dict[str, str]:
    """Header name → column name in the landing tables.

    Table columns are told apart without regard to case. A header name that
    differs from an earlier one (or from a lineage column) only in case gets a
    number: ``region`` and ``Region`` are stored as ``region`` and ``Region_2``.
    Column lists only grow at the end, so a name never changes later.
    """
    taken = {RESCUE_COLUMN, INGESTED_COLUMN, FILE_COLUMN, ARRIVED_COLUMN}
    names = {}
    for column in columns:
        name, number = column, 1
        while name.lower() in taken:
            number += 1
            name = f"{column}_{number}"
        taken.add(name.lower())
        names[column] = name
    return names


def quoted(name: str) -> str:
    """A column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def table_schema(columns: Sequence[str]) -> str:
    """DDL of a landing table with the given header columns."""
    parts = [f"{quoted(name)} {TYPED_COLUMNS.get(c, 'string')}" for c, name in stored_names(columns).items()]
    return ", ".join(parts + [f"{RESCUE_COLUMN} string", f"{INGESTED_COLUMN} timestamp"])


def parse_files(files: DataFrame, columns: Sequence[str], ingested_at: Column | None = None,
                keep_file: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """One row per data line, values bound by header name, with rescue.

    A non-empty value that fails its type is NULL in the typed column and
    appears in ``_rescued_data`` as ``{"column": "raw text"}`` (in column
    order); rows with nothing rescued have ``_rescued_data`` NULL.

    One Parquet file can hold all arrivals of a batch, and a single task reads it. That task only
    cuts contents into lines; packs of lines are then dealt out to be parsed.
    """
    starts = F.when(F.size("_lines") > 1, F.sequence(F.lit(2), F.size("_lines"), F.lit(LINES_PER_PACK)))
    packs = F.transform(starts, lambda start: F.slice("_lines", start, F.lit(LINES_PER_PACK)))
    data = (
        with_header(files)
        .select("file_path", "arrived_at", "_header", *carry, F.posexplode(packs).alias("_pack", "_texts"))
        .repartition("file_path", "arrived_at", "_pack")
        .select("file_path", "arrived_at", "_header", *carry, F.explode("_texts").alias("_text"))
        .withColumn("_fields", split_fields("_text"))
    )
    return bind_fields(data, columns, ingested_at, keep_file, carry)


def bind_fields(data: DataFrame, columns: Sequence[str], ingested_at: Column | None = None,
                keep_file: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Bind ``_fields`` to ``columns`` by the position of each name in ``_header``; type and rescue."""

    def raw(c: str) -> Column:
        pos = F.array_position("_header", F.lit(c))
        return F.when(pos > 0, F.get(F.col("_fields"), (pos - 1).cast("int")))

    # each value is looked up once and typed once, in a projection of its own
    raws = {c: F.col(f"_raw_{i}") for i, c in enumerate(columns)}
    typed = {c: F.col(f"_typed_{i}") if c in TYPED_COLUMNS else raws[c] for i, c in enumerate(columns)}
    data = data.select("file_path", "arrived_at", *carry, *[raw(c).alias(f"_raw_{i}") for i, c in enumerate(columns)])
    data = data.select("*", *[_typed(c, raws[c]).cast(TYPED_COLUMNS[c]).alias(f"_typed_{i}")
                              for i, c in enumerate(columns) if c in TYPED_COLUMNS])
    bad = [(c, F.when(raws[c].isNotNull() & typed[c].isNull(), raws[c])) for c in columns if c in TYPED_COLUMNS]
    if bad:
        m = F.map_filter(F.create_map(*[x for c, v in bad for x in (F.lit(c), v)]), lambda k, v: v.isNotNull())
        rescued = F.when(F.coalesce(*[v for _, v in bad]).isNotNull(), F.to_json(m))
    else:
        rescued = F.lit(None).cast("string")
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    names = stored_names(columns)
    out = [typed[c].alias(names[c]) for c in columns] + [rescued.alias(RESCUE_COLUMN), stamp.alias(INGESTED_COLUMN)]
    if keep_file:
        out += [F.col("file_path").alias(FILE_COLUMN), F.col("arrived_at").alias(ARRIVED_COLUMN)]
    return data.select(*out, *carry)


# --- line-based reading of large files -------------------------------------------------

def number_lines(lines: DataFrame) -> DataFrame:
    """Lines of landed files read by a splittable text scan, numbered in file order.

    ``lines`` has ``file_path``, ``arrived_at``, ``block_start`` and ``value`` (one
    row per LF-terminated line). Ids increase in read order within each split,
    so the first line of a file is the smallest id among its block-0 rows. A CR
    before the LF is dropped. Call this on a batch (not streaming) frame.
    """
    return lines.select(
        "file_path", "arrived_at", "block_start", F.monotonically_increasing_id().alias("_id"),
        F.regexp_replace("value", r"\r\z", "").alias("_text"),
    )


def line_headers(numbered: DataFrame) -> DataFrame:
    """Per file: the header line's id and its field names (a partial aggregate over block 0)."""
    first = numbered.filter(F.col("block_start") == 0).groupBy("file_path").agg(
        F.min("arrived_at").alias("arrived_at"), F.min(F.struct("_id", "_text")).alias("_h"))
    return first.select(
        "file_path", "arrived_at", F.col("_h._id").alias("_header_id"),
        F.when(F.col("_h._text") == F.lit(""), F.array().cast("array<string>"))
        .otherwise(split_fields(F.col("_h._text"))).alias("_header"),
    )


def parse_lines(numbered: DataFrame, headers: DataFrame, columns: Sequence[str],
                ingested_at: Column | None = None, keep_file: bool = False) -> DataFrame:
    """Data lines bound to their file's header (every line but the header line)."""
    data = (
        numbered.join(headers.drop("arrived_at"), "file_path")
        .filter(F.col("_id") != F.col("_header_id"))
        .withColumn("_fields", split_fields("_text"))
    )
    return bind_fields(data, columns, ingested_at, keep_file)


def line_file_summaries(numbered: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file read line by line: header field count and data line count."""
    counts = numbered.groupBy("file_path").agg(F.count(F.lit(1)).alias("_n"))
    return headers.join(counts, "file_path").select(
        "file_path", "arrived_at", F.size("_header").cast("int").alias("header_columns"),
        (F.col("_n") - 1).cast("bigint").alias("data_lines"),
    )


def file_summaries(files: DataFrame) -> DataFrame:
    """Per file with its whole contents: header, header field count and data line count (header-only files give 0).

    Only the header is cut into fields; the other lines are counted.
    """
    first = first_line("content")
    return files.withColumn("_header", split_fields(first)).select(
        *[c for c in files.columns if c != "content"], "_header",
        F.when(first == F.lit(""), F.lit(0)).otherwise(F.size("_header")).cast("int").alias("header_columns"),
        F.greatest(line_count("content") - 1, F.lit(0)).cast("bigint").alias("data_lines"),
    )


def silver_rows_condition() -> Column:
    """Clean rows: nothing rescued and an order id."""
    return F.col(RESCUE_COLUMN).isNull() & F.col("order_id").isNotNull()


def rescued_rows_condition() -> Column:
    """Rows with at least one rescued value, whatever their order id."""
    return F.col(RESCUE_COLUMN).isNotNull()


def silver_rows(bronze: DataFrame) -> DataFrame:
    return bronze.filter(silver_rows_condition())


def rescued_rows(bronze: DataFrame) -> DataFrame:
    return bronze.filter(rescued_rows_condition())


def dropped_condition() -> Column:
    """Rows that reach neither silver nor rescued: NULL order id, nothing rescued."""
    return F.col("order_id").isNull() & F.col(RESCUE_COLUMN).isNull()


# --- audits ---------------------------------------------------------------------------

def file_audit(arrivals: DataFrame, bronze_with_files: DataFrame) -> DataFrame:
    """Per distinct arrival: ingested or ignored, lines, rescued and dropped rows."""
    distinct = file_summaries(arrivals).groupBy("file_path", "arrived_at").agg(
        F.min("header_columns").alias("header_columns"), F.min("data_lines").alias("data_lines"))
    first = arrivals.groupBy("file_path").agg(F.min("arrived_at").alias("_first_at"))
    per_file = bronze_with_files.groupBy(F.col(FILE_COLUMN).alias("file_path")).agg(
        F.count_if(F.col(RESCUE_COLUMN).isNotNull()).alias("_rescued"),
        F.count_if(dropped_condition()).alias("_dropped"),
    )
    ingested = F.col("arrived_at") == F.col("_first_at")
    return (
        distinct.join(first, "file_path").join(per_file, "file_path", "left")
        .select(
            "file_path", "arrived_at",
            F.when(ingested, F.lit("ingested")).otherwise(F.lit("ignored")).alias("status"),
            "header_columns", "data_lines",
            F.when(ingested, F.coalesce("_rescued", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rescued"),
            F.when(ingested, F.coalesce("_dropped", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("dropped"),
        )
    )


def schema_registry(files: DataFrame) -> DataFrame:
    """Where and when each header column was first seen, and how many files carry it."""
    return header_columns(files).select(
        "column_name",
        F.col("_first.file_path").alias("first_file"),
        F.col("_first.arrived_at").alias("first_seen_at"),
        F.col("files").cast("bigint"),
    )


def schema_drift(files: DataFrame) -> DataFrame:
    """Files whose set of header names differs from the previous file's, by arrival time and path."""
    f = files.select(
        "file_path", "arrived_at", F.lit(0).alias("_feed"), F.struct("arrived_at", "file_path").alias("_at"),
        F.array_sort(F.array_distinct(F.filter("_header", lambda x: x.isNotNull()))).alias("_set"))
    f = beside_in_key(f, "_feed", "_at", "_set", "_previous", following=False)
    return f.where("_previous != _set").select(
        "file_path", "arrived_at",
        F.array_sort(F.array_except("_set", "_previous")).alias("added_columns"),
        F.array_sort(F.array_except("_previous", "_set")).alias("removed_columns"),
    )


def late_orders(silver_with_files: DataFrame, days: int = 30) -> DataFrame:
    """Clean rows dated more than ``days`` days before their file arrived (UTC)."""
    late = F.datediff(utc_date(ARRIVED_COLUMN), F.col("order_date"))
    return silver_with_files.filter(late > days).select(
        F.col(FILE_COLUMN).alias("file_path"), "order_id", "order_date",
        F.col(ARRIVED_COLUMN).alias("arrived_at"), late.cast("int").alias("days_late"))


def duplicate_orders(bronze_with_files: DataFrame) -> DataFrame:
    """Order ids on two or more landed rows, with row and file counts."""
    return (
        bronze_with_files.filter(F.col("order_id").isNotNull()).groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct(FILE_COLUMN).alias("files"))
        .filter(F.col("occurrences") >= 2)
    )


def rescued_column_summary(rescued: DataFrame) -> DataFrame:
    """Per column found in ``_rescued_data``: rows and distinct raw values."""
    kv = rescued.select(F.explode(F.from_json(RESCUE_COLUMN, "map<string,string>")).alias("column_name", "v"))
    return kv.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("v").alias("distinct_values"))


def daily_totals(silver: DataFrame) -> DataFrame:
    """Orders, priced orders and exact totals per order date (NULL date its own row)."""
    return silver.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("amount").alias("priced_orders"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
    )


def approx_distinct_customers(silver: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customer ids per order month and region.

    Uses mergeable HyperLogLog sketches (partial per task, merged after the
    shuffle), so the cost does not grow with the number of distinct ids. With
    ``lg_config_k=14`` the standard error is about 0.8 %; small groups are held
    as exact coupon lists by the sketch, so their estimate is the exact count.
    """
    rows = silver.filter(F.col("order_date").isNotNull())
    est = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
    return rows.groupBy(F.trunc("order_date", "month").alias("month"), "region").agg(
        F.round(est).cast("double").alias("estimated_customers"))
