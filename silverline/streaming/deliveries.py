"""Incremental silver, quarantine and gold over delivered customer and order extracts.

Each run reads only files that no earlier run read (stream checkpoints) and stops. A batch of
new files becomes one folder with its silver, quarantine, rule metrics and, for orders, totals
per customer. Gold is kept in parts by customer: a run adds its totals and customers to the parts
they belong to, and reads neither the orders of earlier runs nor the customers of other parts.
All tables are published by one commit at the end of the run; until then, and after a failed
run, readers see those of the run before.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from silverline.operators import bronze as B
from silverline.operators import gold as G
from silverline.operators.quality import RuleSet, judge, rejected_rows, silver_rows, violation_aggregates
from silverline.plans.batch import ENTITIES
from silverline.session import new_run_id
from silverline.sources.batches import BatchFolders
from silverline.sources.events import RunLog, expectations
from silverline.sources.tables import TableStore, list_children

RAW_SCHEMAS = {
    "customers": "source_file string, line_no bigint, customer_id string, customer_name string, city string, "
                 "customer_email string",
    "orders": "source_file string, line_no bigint, order_id string, customer_id string, amount string, city string",
}
TYPED = {"customers": B.customers_bronze, "orders": B.orders_bronze}
GOLD = "customer_order_summary"
TABLE_PARTS = ("silver", "rejected")
CUSTOMER_SCHEMA = "customer_id bigint, customer_name string, city string, region string"
TOTALS_SCHEMA = f"customer_id bigint, order_count bigint, total_amount {G.TOTAL}"
# Parts of gold, by hash of the customer.
GOLD_PARTS = 64
RULE_METRICS_SCHEMA = "name string, dataset string, passed_records bigint, failed_records bigint"


class DeliveryIngest:
    """Tables kept up to date under one folder as deliveries arrive."""

    def __init__(self, spark: SparkSession, root: str, rules: DataFrame, run_log: RunLog | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rules = {entity: RuleSet.from_table(rules, entity) for entity in ENTITIES}
        self.store = TableStore(spark, self.root)
        self.batches = {entity: BatchFolders(spark, f"{self.root}/batches/{entity}") for entity in ENTITIES}
        self.gold = BatchFolders(spark, f"{self.root}/gold")
        self.revisions = BatchFolders(spark, f"{self.root}/revisions")
        self.run_log = run_log

    def table(self, name: str) -> DataFrame:
        """A silver or quarantine table or gold, as the last finished run left it."""
        return self.store.read(name)

    def _write_batch(self, entity: str, batch: DataFrame, folder: str) -> None:
        rules = self.rules[entity]
        judged = judge(TYPED[entity](batch, keep_line=True), ENTITIES[entity], rules)
        seen = Observation(f"{entity}_{uuid.uuid4().hex}")
        judged.observe(seen, F.count(F.lit(1)).alias("__rows"), *violation_aggregates(rules)).transform(
            rejected_rows, ENTITIES[entity], rules).write.parquet(f"{folder}/rejected")
        silver_rows(judged, rules).write.parquet(f"{folder}/silver")
        if entity == "orders":
            G.order_rollup(self.spark.read.parquet(f"{folder}/silver")).write.parquet(f"{folder}/totals")
        failed = dict(seen.get)
        metrics = expectations(f"{entity}_silver", failed.pop("__rows"), failed)
        self.spark.createDataFrame(metrics, RULE_METRICS_SCHEMA).coalesce(1).write.parquet(f"{folder}/rules")

    def _ingest(self, entity: str, folder: str, run_id: str) -> None:
        def apply(batch: DataFrame, batch_id: int) -> None:
            target = self.batches[entity].publish(batch_id, lambda staging: self._write_batch(entity, batch, staging))
            if self.run_log:
                self.run_log.batch_rules(run_id, target, self.spark.read.parquet(f"{target}/rules").collect())

        (self.spark.readStream.schema(RAW_SCHEMAS[entity]).parquet(folder).writeStream.foreachBatch(apply)
         .option("checkpointLocation", f"{self.root}/checkpoints/{entity}")
         .trigger(availableNow=True).start().awaitTermination())

    def run(self, customers: str, orders: str, run_id: str | None = None) -> None:
        """Take in the new files of both folders, then publish all tables together."""
        run_id = run_id or new_run_id()
        for entity, folder in (("customers", customers), ("orders", orders)):
            self._ingest(entity, folder, run_id)
        self._publish()

    def withdraw(self, files: Sequence[str]) -> None:
        """Take the rows of these source files out of every table.

        Batches that hold such rows are written again without them, and one rename puts all of them
        in place of the old ones; then all tables are published together. Files that are delivered
        again afterwards count as new deliveries.
        """
        gone = F.col("_source_file").isin(*files)

        def write(staging: str) -> None:
            for entity in ENTITIES:
                for name in self._holding(entity, gone):
                    source, target = f"{self.root}/{self._folders(entity)[name]}", f"{staging}/{entity}/{name}"
                    for part in TABLE_PARTS:
                        self.spark.read.parquet(f"{source}/{part}").where(~gone).write.parquet(f"{target}/{part}")
                    if entity == "orders":
                        G.order_rollup(self.spark.read.parquet(f"{target}/silver")).write.parquet(f"{target}/totals")
            self.spark.createDataFrame([(f,) for f in files], "source_file string").coalesce(1).write.parquet(f"{staging}/withdrawn")

        self.revisions.publish(len(self.revisions.names()), write)
        self._publish()

    def _folders(self, entity: str) -> dict[str, str]:
        """The folder of each batch under the root: the one written last."""
        found = {name: f"batches/{entity}/{name}" for name in self.batches[entity].names()}
        for revision in self.revisions.names():
            folder = f"revisions/{revision}/{entity}"
            found |= {name: f"{folder}/{name}" for name in list_children(self.spark, f"{self.root}/{folder}")}
        return found

    def _published(self, entity: str, part: str) -> str:
        """Path pattern of one part of all batches; later batches do not match it."""
        return f"{self.root}/{{{','.join(self._folders(entity).values())}}}/{part}"

    def _holding(self, entity: str, rows: Column) -> list[str]:
        """Names of the batches with such rows in silver or quarantine."""
        if not self._folders(entity):
            return []
        name = F.regexp_extract(F.input_file_name(), "/(b[0-9]+)/(silver|rejected)/[^/]*$", 1).alias("name")
        silver, rejected = (self.spark.read.parquet(self._published(entity, part)).where(rows).select(name) for part in TABLE_PARTS)
        return sorted(r["name"] for r in silver.union(rejected).distinct().collect())

    def _publish(self) -> None:
        """Publish silver, quarantine and gold of all batches in one commit."""
        paths = {f"{entity}_{part}": self._published(entity, part) for entity in self.batches
                 for part in TABLE_PARTS if self._folders(entity)}
        if len(paths) == 4:
            parts = self._refresh_gold()
            paths[GOLD] = f"{self.root}/{{{','.join(p for k, p in sorted(parts.items()) if k.startswith('rows/'))}}}"
        if paths:
            self.store.commit(new_run_id(), paths)

    # gold, kept in parts by customer ------------------------------------------------
    def _refresh_gold(self) -> dict[str, str]:
        """Bring gold up to date with all batches; the folder of each part of its rows and order totals.

        Only parts with a customer of the new batches are written again, from their earlier rows and
        totals. After a withdrawal, gold is built anew from all batches.
        """
        used, parts = [], {}
        if self.gold.names():
            used, parts = self.spark.read.parquet(f"{self.gold.root}/{self.gold.names()[-1]}/state").first()
        folders = {entity: list(self._folders(entity).values()) for entity in ENTITIES}
        present = sorted(sum(folders.values(), []))
        if not set(used) <= set(present):
            used, parts = [], {}
        new = {entity: [f for f in paths if f not in used] for entity, paths in folders.items()}
        if any(new.values()):
            number = len(self.gold.names())
            target = self.gold.publish(number, lambda staging: self._write_gold(staging, f"gold/b{number:012d}", new, present, parts))
            parts = self.spark.read.parquet(f"{target}/state").first()["parts"]
        return parts

    def _write_gold(self, staging: str, name: str, new: dict[str, list[str]], present: list[str], parts: dict[str, str]) -> None:
        def read(paths: list[str], schema: str) -> DataFrame:
            found = [f"{self.root}/{p}" for p in paths]
            return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

        def write(df: DataFrame, kind: str) -> None:
            # rebalancing splits a part that one customer makes large
            df.select("*", part).hint("rebalance", "part").write.partitionBy("part").parquet(f"{staging}/{kind}")

        part = F.pmod(F.xxhash64("customer_id"), F.lit(GOLD_PARTS)).cast("int").alias("part")
        customers = read([f"{f}/silver" for f in new["customers"]], CUSTOMER_SCHEMA)
        totals = read([f"{f}/totals" for f in new["orders"]], TOTALS_SCHEMA)
        touched = [r["part"] for r in customers.select(part).union(totals.select(part)).distinct().collect()]
        earlier = {kind: [parts[k] for k in (f"{kind}/part={t}" for t in touched) if k in parts] for kind in ("rows", "totals")}
        write(read(earlier["totals"], TOTALS_SCHEMA).unionByName(totals).groupBy("customer_id").agg(
            F.sum("order_count").alias("order_count"), F.sum("total_amount").cast(G.TOTAL).alias("total_amount")), "totals")
        rows = read(earlier["rows"], CUSTOMER_SCHEMA).unionByName(customers)
        write(G.with_order_totals(rows, self.spark.read.schema(TOTALS_SCHEMA).parquet(f"{staging}/totals").drop("part")), "rows")
        written = {f"{kind}/{k}": f"{name}/{kind}/{k}" for kind in ("rows", "totals")
                   for k in list_children(self.spark, f"{staging}/{kind}") if k.startswith("part=")}
        if not parts:  # so that gold without any customer is an empty table
            read([], f"{CUSTOMER_SCHEMA}, order_count bigint, total_amount {G.TOTAL}").write.parquet(f"{staging}/none")
            written["rows/none"] = f"{name}/none"
        self.spark.createDataFrame([(present, parts | written)], "used array<string>, parts map<string, string>").coalesce(
            1).write.parquet(f"{staging}/state")
