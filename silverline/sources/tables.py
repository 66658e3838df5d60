"""Published tables with run-level commits.

Overwriting a parquet directory in place leaves it empty when the write fails,
so a failed run would destroy the last good table. Instead every run writes its
tables into new folders and, only when the whole run succeeded, writes a small
commit manifest naming them. Readers resolve a table through the newest commit
that contains it, so they keep seeing the previous tables until a run commits.

Layout under ``root``::

    tables/<table>/<run_id>-<attempt>/...    one folder per written version and attempt
    commits/<run_id>/part-*.json             manifest rows (table_name, path, columns)

A manifest entry may name the columns to read, so one written dataset can
publish several tables (for example silver and quarantine written in one pass
as two partitions).

Nothing is ever deleted: a full refresh is just a run whose commit names new
folders for every table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` in one file-system rename (the publication step of a batch)."""
    fs, s = _hadoop_path(spark, src)
    d = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


class TableStore:
    """Versioned parquet tables published by run-level commit manifests."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # a retried run (same run id) writes beside, never over, what a failed attempt left
        self.attempt = uuid.uuid4().hex[:12]

    def version_path(self, table: str, run_id: str) -> str:
        return f"{self.root}/tables/{table}/{run_id}-{self.attempt}"

    def write(self, table: str, df: DataFrame, run_id: str) -> str:
        """Write one table version; it stays invisible until the run commits."""
        path = self.version_path(table, run_id)
        df.write.mode("errorifexists").parquet(path)
        return path

    def extend(self, table: str, df: DataFrame, run_id: str) -> str:
        """Write more rows for a published table; a path pattern of its present files and the new ones."""
        base = f"{self.root}/tables/{table}/"
        present = self.path(table) or ""
        if not present.startswith(base):
            raise LookupError(f"table {table!r} has no files of its own under {self.root}")
        folders = [*present.removeprefix(base).strip("{}").split(","), self.write(table, df, run_id).removeprefix(base)]
        return f"{base}{{{','.join(folders)}}}"

    def commit(self, run_id: str, paths: Mapping[str, str | tuple[str, Sequence[str]]]) -> None:
        """Publish the given table versions together.

        A value is a path, or (path, columns) when only those columns form the table.
        """
        rows = []
        for name, ref in sorted(paths.items()):
            path, cols = (ref, None) if isinstance(ref, str) else ref
            rows.append((name, path, json.dumps(list(cols)) if cols else None))
        manifest = self.spark.createDataFrame(rows, "table_name string, path string, columns string")
        manifest.coalesce(1).write.mode("errorifexists").json(f"{self.root}/commits/{run_id}")

    def committed_runs(self) -> list[str]:
        base = f"{self.root}/commits"
        return [r for r in list_children(self.spark, base)
                if path_exists(self.spark, f"{base}/{r}/_SUCCESS")]

    def manifest(self) -> dict[str, tuple[str, list[str] | None]]:
        """Table name to (published path, columns), the newest commit winning."""
        runs = self.committed_runs()
        if not runs:
            return {}
        resolved: dict[str, tuple[str, list[str] | None]] = {}
        paths = [f"{self.root}/commits/{r}" for r in runs]
        rows = (
            self.spark.read.schema("table_name string, path string, columns string").json(paths)
            .selectExpr("table_name", "path", "columns",
                        "regexp_extract(input_file_name(), 'commits/([^/]+)/', 1) AS run")
            .collect()
        )
        for row in sorted(rows, key=lambda r: r["run"]):
            cols = json.loads(row["columns"]) if row["columns"] else None
            resolved[row["table_name"]] = (row["path"], cols)
        return resolved

    def path(self, table: str) -> str | None:
        ref = self.manifest().get(table)
        return ref[0] if ref else None

    def read_ref(self, ref: str | tuple[str, Sequence[str] | None]) -> DataFrame:
        """Read one table reference: a path, or a path with its column list."""
        path, cols = (ref, None) if isinstance(ref, str) else ref
        if cols:
            return self.spark.read.option("mergeSchema", "true").parquet(path).select(*[f"`{c}`" for c in cols])
        return self.spark.read.parquet(path)

    def read(self, table: str) -> DataFrame:
        ref = self.manifest().get(table)
        if ref is None:
            raise LookupError(f"table {table!r} has not been published under {self.root}")
        return self.read_ref(ref)
