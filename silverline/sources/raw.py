"""Input tables of a source set and CSV extract reading.

A *source set* is a folder holding the raw inputs as parquet tables named
``<table>.parquet``: extract rows, the change feed, landed files, the run log
and the two configuration tables. Raw extract files can also be read straight
from CSV into the same row shape with :func:`read_csv_extract`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.functions.parsing import empty_to_null
from silverline.session import scratch_dir

INPUT_TABLES = (
    "customer_rows",
    "order_rows",
    "customer_feed",
    "landing_files",
    "run_events",
    "quality_rules",
    "data_contracts",
)

CUSTOMER_FIELDS = ("customer_id", "customer_name", "city", "customer_email")
ORDER_FIELDS = ("order_id", "customer_id", "amount", "city")
FEED_FIELDS = CUSTOMER_FIELDS + ("change_type", "sequence_num")

# Fields keep their white space; a quote inside a quoted field is doubled.
CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}

ARRIVAL_SCHEMA = "file_path string, arrived_at timestamp, content string"


class SourceSet:
    """Named access to the input tables of one source folder."""

    feed_format = "parquet"
    keep_lines = False

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def stream_glob(self, name: str) -> tuple[str, str]:
        """(base path, glob) that a file stream can watch for this table's files."""
        return self.root, f"{self.root}/{name}.parquet*"


class CsvFolder:
    """A source folder of headed CSV files, read as the input tables of a medallion run.

    ``customers*`` and ``orders*`` are extract files (or folders of them), ``cdc`` is the
    folder of change files. The quality rules are given separately.
    """

    feed_format = "csv"
    keep_lines = True  # tables built from files keep each row's line number

    def __init__(self, spark: SparkSession, root: str, rules: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rules = rules

    def table(self, name: str) -> DataFrame:
        if name == "quality_rules":
            return self.rules
        files, fields = {"customer_rows": ("customers*", CUSTOMER_FIELDS), "order_rows": ("orders*", ORDER_FIELDS)}[name]
        return read_csv_extract(self.spark, f"{self.root}/{files}", fields)

    def stream_glob(self, name: str) -> tuple[str, str]:
        return self.root, {"customer_feed": f"{self.root}/cdc"}[name]


def read_csv_extract(spark: SparkSession, paths: str | Sequence[str],
                     fields: Sequence[str]) -> DataFrame:
    """Read headed CSV extract files as text rows in the raw-row shape.

    Columns bind by position (the header line is skipped, not matched), every
    field stays text with white space intact, and an empty field is NULL.
    ``line_no`` counts the lines of the file, the header being line 1. A large file is read
    by many tasks, so lines are first stored with their place in the part of the file that
    a task read; the parts before it give the rest of the number. The table of parts is about as
    long as the list of files, so it goes to the lines, which are not shuffled.
    """
    lines = f"{scratch_dir(spark, 'csv-lines')}/lines"
    spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"), "value",
    ).write.parquet(lines)
    stored = spark.read.parquet(lines)
    before = Window.partitionBy("source_file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("source_file", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "source_file", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("offset"))
    line = F.when(F.col("value").endswith("\r"), F.regexp_replace("value", r"\r\z", "")).otherwise(F.col("value"))
    row = F.from_csv(line, ", ".join(f"`{f}` string" for f in fields), CSV_OPTIONS)
    return (
        stored.join(F.broadcast(parts), ["source_file", "part"])
        .select("source_file", (F.col("place") + F.col("offset")).alias("line_no"), "value")
        .where((F.col("line_no") > 1) & ~F.col("value").isin("", "\r"))
        .select("source_file", "line_no", row.alias("row"))
        .select("source_file", "line_no", *[empty_to_null(F.col(f"row.{f}")).alias(f) for f in fields])
    )


def landed_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch a folder of landed CSV files as a stream of their lines.

    The text scan splits large files across tasks; each row carries the file's
    path, its modification time as the arrival time, and the start of the split
    it came from (the header is the first line of split 0). Lines end at LF
    only, so a CR inside a line stays. The stream's checkpoint records which
    files were read.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        "value",
    )


def change_files_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch a folder of headed change-feed CSV files as a stream of text rows.

    Columns bind by position; fields stay text (typing is the bronze step's job).
    """
    schema = ", ".join(f"`{f}` string" for f in FEED_FIELDS)
    reader = spark.readStream.schema(schema).option("header", True).options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.lit(None).cast("bigint").alias("line_no"),
        *[empty_to_null(f).alias(f) for f in FEED_FIELDS],
    )
