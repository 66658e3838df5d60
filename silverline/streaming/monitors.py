"""Continuously maintained summary tables over streams.

A streaming aggregation keeps its per-key state in Spark's checkpointed state
store, so a restarted run resumes from the checkpoint and only new input is
read. Results are bounded by the number of keys (dates, runs), so each
micro-batch publishes the complete result as a new version folder (staging
folder + one rename); readers take the newest published version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions.parsing import whole_seconds_between
from silverline.operators import landing as L
from silverline.operators.runlog import parse_events
from silverline.sources.tables import list_children, path_exists, rename_path


class StreamingSummary:
    """A keyed aggregate of a stream, published as a complete table after each batch."""

    def __init__(self, spark: SparkSession, state_dir: str, schema: str):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.versions = f"{self.root}/versions"
        self.schema = schema

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        target = f"{self.versions}/v{batch_id:012d}"
        if path_exists(self.spark, target):
            return
        staging = f"{self.versions}/_staging/{batch_id:012d}-{uuid.uuid4().hex}"
        batch.write.parquet(staging)
        if not rename_path(self.spark, staging, target) and not path_exists(self.spark, target):
            raise RuntimeError(f"could not publish summary version {batch_id}")

    def run(self, aggregated: DataFrame) -> None:
        """Run the (streaming) aggregate until the available input is consumed."""
        q = (
            aggregated.writeStream.outputMode("complete")
            .foreachBatch(self._publish)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def table(self) -> DataFrame:
        pub = [v for v in list_children(self.spark, self.versions) if v.startswith("v")]
        if not pub:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.versions}/{pub[-1]}")


DAILY_TOTALS_SCHEMA = "order_date date, orders bigint, priced_orders bigint, total_amount decimal(20,2)"


def daily_totals_stream(spark: SparkSession, silver_stream: DataFrame, state_dir: str) -> StreamingSummary:
    """Daily totals over a stream of clean landed orders; late rows count on their own date."""
    summary = StreamingSummary(spark, state_dir, DAILY_TOTALS_SCHEMA)
    summary.run(L.daily_totals(silver_stream))
    return summary


def run_states(events: DataFrame) -> DataFrame:
    """Per run, first and last progress time and the latest state (stream or batch)."""
    parsed = parse_events(events).filter(F.col("event_type") == "update_progress")
    return parsed.groupBy("update_id").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.max(F.struct(F.col("ts"), F.col("d.update_progress.state").alias("state"))).alias("_last"),
    )


def run_monitor_stream(spark: SparkSession, events_stream: DataFrame, state_dir: str) -> DataFrame:
    """Keep a live table of run states from a stream of run-log events.

    Events may arrive in any order and batching, repeated or late: the state
    per run is min/max aggregates, so late events still update the row.
    """
    summary = StreamingSummary(
        spark, state_dir,
        "update_id string, started_at timestamp, ended_at timestamp, "
        "_last struct<ts: timestamp, state: string>",
    )
    summary.run(run_states(events_stream))
    return summary.table().select(
        "update_id", "started_at", "ended_at",
        whole_seconds_between("started_at", "ended_at").alias("duration_seconds"),
        F.col("_last.state").alias("final_state"),
    )
