"""Tables that grow by one folder per micro-batch of a stream."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from silverline.sources.tables import list_children, path_exists, rename_path


class RunFeed:
    """Rows that runs add to a table, each run once, however often it is offered."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.batches = BatchFolders(spark, root)

    def append(self, runs: DataFrame, rows: DataFrame) -> None:
        """Add the ``rows`` of those ``runs`` (both by ``update_id``) that the feed has not had yet."""
        had = self.batches.published("runs")
        fresh = runs.select("update_id").distinct()
        if had:
            fresh = fresh.join(self.spark.read.parquet(had), "update_id", "left_anti")

        def write(staging: str) -> None:
            fresh.write.parquet(f"{staging}/runs")
            new = self.spark.read.parquet(f"{staging}/runs")
            rows.join(new, "update_id", "left_semi").select(*rows.columns).write.parquet(f"{staging}/rows")

        self.batches.publish(len(self.batches.names()), write)

    def read(self) -> DataFrame:
        """All rows added by now."""
        return self.spark.read.parquet(self.batches.published("rows"))


class BatchFolders:
    """What the micro-batches of one stream wrote: a folder each, published by a rename.

    A batch that is repeated after a failure finds its folder and writes nothing; one that
    failed before the rename leaves only an ignored staging folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def names(self) -> list[str]:
        return [n for n in list_children(self.spark, self.root) if n.startswith("b")]

    def publish(self, batch_id: int, write: Callable[[str], None]) -> str:
        """Let ``write`` fill a staging folder, then publish it; the path of the batch."""
        name = f"b{batch_id:012d}"
        target = f"{self.root}/{name}"
        if not path_exists(self.spark, target):
            staging = f"{self.root}/_staging/{name}-{uuid.uuid4().hex}"
            write(staging)
            if not rename_path(self.spark, staging, target) and not path_exists(self.spark, target):
                raise RuntimeError(f"could not publish batch {batch_id} under {self.root}")
        return target

    def published(self, part: str = "") -> str | None:
        """Path pattern of the batches published by now, or of one part of each; None without any.

        Later batches do not match it, so a reader of the pattern keeps seeing the same rows.
        """
        names = self.names()
        return f"{self.root}/{{{','.join(names)}}}{'/' + part if part else ''}" if names else None
