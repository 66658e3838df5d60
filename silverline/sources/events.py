"""The run log: events of jobs, their tables and the quality rules, appended while they work."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_EVENT_SCHEMA = (
    "event_id string, timestamp timestamp, event_type string, level string, "
    "origin struct<pipeline_name: string, update_id: string, flow_name: string>, details string, message string"
)


def expectations(dataset: str, rows: int, failed: Mapping[str, int]) -> list[dict]:
    """Passed and failed records of each rule, as ``data_quality`` events carry them."""
    return [{"name": name, "dataset": dataset, "passed_records": rows - n, "failed_records": n} for name, n in failed.items()]


class RunLog:
    """Append-only run log in the event shape the run reports read."""

    def __init__(self, spark: SparkSession, path: str, pipeline_name: str = "medallion"):
        self.spark = spark
        self.path = path
        self.pipeline_name = pipeline_name

    def append(self, events: list[tuple[str, str, str | None, dict, str]], update_id: str, event_id: str | None = None) -> None:
        """Each event is (event_type, level, flow_name, details, message).

        A single event can bring its own id; when it is appended again, readers see the first one.
        """
        now = dt.datetime.now(dt.timezone.utc)
        rows = [
            (event_id or uuid.uuid4().hex, now + dt.timedelta(microseconds=i), etype, level,
             (self.pipeline_name, update_id, flow), json.dumps(details), message)
            for i, (etype, level, flow, details, message) in enumerate(events)
        ]
        self.spark.createDataFrame(rows, RUN_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def state(self, update_id: str, state: str, level: str = "INFO", message: str = "") -> None:
        self.append([("update_progress", level, None, {"update_progress": {"state": state}},
                      message or f"Update is {state}.")], update_id)

    def flow(self, update_id: str, table: str, status: str, message: str = "", event_id: str | None = None, **details) -> None:
        """The status of one table of a run, with what is known about it by then."""
        self.append([("flow_progress", "ERROR" if status == "FAILED" else "INFO", table,
                      {"flow_progress": {"status": status} | details}, message or f"Flow '{table}' is {status}.")], update_id, event_id)

    def batch_rules(self, update_id: str, batch: str, metrics: Iterable) -> None:
        """Rule metrics of one published micro-batch: rows with the fields of ``expectations``."""
        found: dict[str, list[dict]] = {}
        for m in metrics:
            found.setdefault(m["dataset"], []).append(m.asDict())
        for dataset, rules in found.items():
            self.flow(update_id, dataset, "RUNNING", event_id=f"{dataset} {batch}", data_quality={"expectations": rules})

    def read(self) -> DataFrame:
        events = self.spark.read.schema(RUN_EVENT_SCHEMA).parquet(self.path)
        rest = [c for c in events.columns if c != "event_id"]
        return events.groupBy("event_id").agg(F.min(F.struct(*rest)).alias("e")).select("event_id", *[f"e.{c}" for c in rest])
