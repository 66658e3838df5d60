"""Incremental ingest of landed order files (bronze → silver / rescued).

Arrivals are read as a file stream with a checkpoint, so each arrival record is
processed once across runs. Every micro-batch is handled in ``foreachBatch``:

1. keep each path's earliest arrival in the batch and drop paths already seen
   in earlier batches (an anti-join against the published file lists);
2. widen the saved column list with header names not seen before (only the
   distinct names reach the driver);
3. parse the files, binding values by header name and rescuing bad values;
4. save the widened column list, write rows and the batch's file list into a staging
   folder, then publish the batch with one rename to ``b<batch id>``; the column list
   counts from then on.

A replayed batch finds its folder already published and does nothing; a batch
that failed before the rename leaves only an ignored staging folder. Silver and
rescued tables are then derived by two further streams over the published
bronze rows, each with its own checkpoint, started after bronze has finished so
they see the widened schema.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from silverline.operators import landing as L
from silverline.session import new_run_id
from silverline.sources.batches import BatchFolders
from silverline.sources.events import RunLog, expectations
from silverline.sources.raw import ARRIVAL_SCHEMA, landed_lines_stream

BRONZE = "orders_autoloader_bronze"
SILVER = "orders_autoloader_silver"
RESCUED = "orders_autoloader_rescued"
#: The rule that silver rows must pass; rows with rescued values go to their own table instead.
SILVER_RULE = "valid_order_id"


@dataclass
class LandingResult:
    batches: int
    dropped_null_order_id: int


class LandingIngest:
    """Landing tables kept under one state folder.

    ``state_dir`` holds the checkpoints, the published batches (rows, file
    lists) and the silver and rescued tables. Column lists and checkpoints can be
    kept elsewhere with ``schema_dir`` and ``checkpoint_dir``. A full refresh is a
    new ``state_dir`` (and new ones of these).
    """

    def __init__(self, spark: SparkSession, state_dir: str, max_files_per_trigger: int | None = None,
                 schema_dir: str | None = None, checkpoint_dir: str | None = None, run_log: RunLog | None = None):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.schemas = (schema_dir or f"{self.root}/schemas").rstrip("/")
        self.checkpoints = (checkpoint_dir or f"{self.root}/checkpoints").rstrip("/")
        self.batches = BatchFolders(spark, f"{self.root}/batches")
        self.derived = {name: BatchFolders(spark, f"{self.root}/tables/{name}") for name in (SILVER, RESCUED)}
        self.max_files = max_files_per_trigger
        self.run_log = run_log

    # published state --------------------------------------------------------------
    def columns(self) -> list[str]:
        """The saved (widened) data column list; the declared columns before any batch."""
        pub = self.batches.names()
        if not pub:
            return list(L.DECLARED_COLUMNS)
        row = self.spark.read.schema("columns string").json(f"{self.schemas}/{pub[-1]}").first()
        return json.loads(row["columns"])

    def stored_schema(self) -> str:
        return L.table_schema(self.columns()) + f", {L.FILE_COLUMN} string, {L.ARRIVED_COLUMN} timestamp"

    def bronze_rows(self) -> DataFrame:
        """Published bronze rows with their file lineage columns."""
        return self._stored(self.batches.published("rows"))

    def _stored(self, path: str | None) -> DataFrame:
        if path is None:
            return self.spark.createDataFrame([], self.stored_schema())
        return self.spark.read.schema(self.stored_schema()).parquet(path)

    def seen_files(self) -> DataFrame | None:
        path = self.batches.published("files")
        return path and self.spark.read.schema(
            "file_path string, arrived_at timestamp, header_columns int, data_lines bigint").parquet(path)

    def public_columns(self) -> list[str]:
        return [*L.stored_names(self.columns()).values(), L.RESCUE_COLUMN, L.INGESTED_COLUMN]

    def published(self, name: str) -> str | None:
        """Path pattern of a landing table's files as of now; files of later batches do not match it."""
        return self.batches.published("rows") if name == BRONZE else self.derived[name].published()

    def table(self, name: str) -> DataFrame:
        return self._stored(self.published(name)).select(*[L.quoted(c) for c in self.public_columns()])

    def table_path(self, name: str) -> str:
        """Where a stream finds a landing table's files, also those of later batches."""
        return f"{self.batches.root}/b*/rows" if name == BRONZE else f"{self.derived[name].root}/b*"

    # the ingest stream -----------------------------------------------------------
    def _unseen(self, paths: DataFrame) -> DataFrame | None:
        """Paths of this batch already ingested by an earlier batch (None when nothing was)."""
        seen = self.seen_files()
        if seen is None:
            return None
        return seen.select("file_path").join(paths, "file_path", "left_semi")

    def _stage_contents(self, batch: DataFrame, staging: str, name: str) -> None:
        """Arrival records with whole contents: choose each path's earliest arrival, then parse those."""
        files = L.first_arrivals(batch).persist()
        already = self._unseen(files.select("file_path"))
        if already is not None:
            fresh = files.join(already, "file_path", "left_anti").persist()
            files.unpersist()
            files = fresh
        try:
            columns = L.widen_columns(self.columns(), files)
            self._write_rows(L.parse_arrivals(batch, files, columns, self._stamp(), keep_file=True), staging)
            files.select("file_path", "arrived_at", "header_columns", "data_lines").write.parquet(f"{staging}/files")
            self._write_columns(columns, name)
        finally:
            files.unpersist()

    def _stage_lines(self, batch: DataFrame, staging: str, name: str) -> None:
        """Lines of landed files read by a splittable scan: headers from split 0, then parse."""
        numbered = L.number_lines(batch).persist()
        try:
            headers = L.line_headers(numbered)
            already = self._unseen(headers.select("file_path"))
            if already is not None:
                headers = headers.join(already, "file_path", "left_anti")
            headers = headers.persist()
            columns = L.widen_columns(self.columns(), headers)
            self._write_rows(L.parse_lines(numbered, headers, columns, self._stamp(), keep_file=True), staging)
            L.line_file_summaries(numbered, headers).write.parquet(f"{staging}/files")
            self._write_columns(columns, name)
            headers.unpersist()
        finally:
            numbered.unpersist()

    def _write_rows(self, rows: DataFrame, staging: str) -> None:
        """Write a batch's bronze rows and, counted on the way, the metrics of the silver rule."""
        seen = Observation(f"landed_{uuid.uuid4().hex}")
        rows.observe(seen, F.count_if(L.silver_rows_condition()).alias("passed"), F.count_if(L.dropped_condition()).alias("failed")
                     ).write.parquet(f"{staging}/rows")
        counts = seen.get
        metrics = expectations(SILVER, counts["passed"] + counts["failed"], {SILVER_RULE: counts["failed"]})
        self.spark.createDataFrame(metrics, "name string, dataset string, passed_records bigint, failed_records bigint").coalesce(
            1).write.parquet(f"{staging}/rules")

    def _stamp(self):
        return F.lit(self._run_started).cast("timestamp")

    def _write_columns(self, columns: list[str], name: str) -> None:
        """Save the column list of a batch; a repeated batch finds the same columns and adds an equal row."""
        (self.spark.createDataFrame([(json.dumps(columns),)], "columns string")
         .coalesce(1).write.mode("append").json(f"{self.schemas}/{name}"))

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        stage = self._stage_lines if self._source_format == "csv" else self._stage_contents
        target = self.batches.publish(batch_id, lambda staging: stage(batch, staging, f"b{batch_id:012d}"))
        if self.run_log:
            self.run_log.batch_rules(self._run_id, target, self.spark.read.parquet(f"{target}/rules").collect())

    def _arrivals(self, source_path: str, base_path: str | None, source_format: str) -> DataFrame:
        if source_format == "csv":
            return landed_lines_stream(self.spark, source_path, self.max_files)
        reader = self.spark.readStream.schema(ARRIVAL_SCHEMA)
        if base_path:
            reader = reader.option("basePath", base_path)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return L.with_positions(reader.parquet(source_path))

    def _ingest(self, source_path: str, base_path: str | None, source_format: str = "parquet") -> None:
        q = (
            self._arrivals(source_path, base_path, source_format).writeStream
            .foreachBatch(self._process)
            .option("checkpointLocation", f"{self.checkpoints}/ingest")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def _derive(self, name: str, keep):
        """Start the stream that keeps ``name`` up to date from the published bronze rows."""
        src = self.spark.readStream.schema(self.stored_schema()).parquet(self.table_path(BRONZE))
        return (
            src.filter(keep).writeStream
            .foreachBatch(lambda batch, k: self.derived[name].publish(k, batch.write.parquet) and None)
            .option("checkpointLocation", f"{self.checkpoints}/{name}")
            .trigger(availableNow=True)
            .start()
        )

    def run(self, source_path: str, base_path: str | None = None, source_format: str = "parquet",
            run_id: str | None = None) -> LandingResult:
        """Ingest everything that arrived since the last run, then update silver and rescued.

        ``source_format`` is ``parquet`` for a folder of arrival records
        ``(file_path, arrived_at, content)`` or ``csv`` for a folder of the landed
        CSV files themselves, which are read line by line (a large file is
        split across tasks). With a run log, each batch's rule metrics are logged under ``run_id``.
        """
        self._run_started = self.spark.sql("SELECT current_timestamp() AS t").first()["t"]
        self._source_format = source_format
        self._run_id = run_id or new_run_id()
        earlier = set(self.batches.names())
        self._ingest(source_path, base_path, source_format)
        added = [b for b in self.batches.names() if b not in earlier]
        if not self.batches.names():
            return LandingResult(0, 0)
        # silver and rescued are independent streams over bronze; they run side by side
        silver = self._derive(SILVER, L.silver_rows_condition())
        rescued = self._derive(RESCUED, L.rescued_rows_condition())
        silver.awaitTermination()
        rescued.awaitTermination()
        if not added:
            return LandingResult(0, 0)
        failed = self.spark.read.parquet(*[f"{self.batches.root}/{b}/rules" for b in added]).agg(F.sum("failed_records")).first()[0]
        return LandingResult(len(added), failed)

    def row_counts(self) -> DataFrame:
        """Row counts of the three landing tables plus rows dropped for a NULL order id."""
        bronze = self.bronze_rows()
        counts = bronze.agg(F.count(F.lit(1)).alias("b"), F.count_if(L.dropped_condition()).alias("d"))
        s = self.table(SILVER).agg(F.count(F.lit(1)).alias("n"))
        r = self.table(RESCUED).agg(F.count(F.lit(1)).alias("n"))
        parts = counts.select(F.inline(F.array(
            F.struct(F.lit(BRONZE).alias("table_name"), F.col("b").alias("row_count")),
            F.struct(F.lit("dropped_null_order_id").alias("table_name"), F.col("d").alias("row_count")),
        )))
        return (parts.unionByName(s.select(F.lit(SILVER).alias("table_name"), F.col("n").alias("row_count")))
                .unionByName(r.select(F.lit(RESCUED).alias("table_name"), F.col("n").alias("row_count"))))
