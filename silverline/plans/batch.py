"""Lazy bronze → silver → quarantine → gold plans over one source set.

:class:`BatchPlan` only builds DataFrames; nothing runs until a caller writes
or collects. The medallion job writes these same plans, and the individual
reports use them directly.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from silverline.operators import bronze as B
from silverline.operators import gold as G
from silverline.operators.quality import (
    CUSTOMERS,
    ORDERS,
    Entity,
    RuleSet,
    judge,
    rejected_rows,
    silver_rows,
)
from silverline.sources.raw import CsvFolder, SourceSet

# Bronze schemas the rule conditions are written against.
BRONZE_SCHEMAS = {
    "customers": "customer_id bigint, customer_name string, city string, customer_email string, "
                 "_source_file string, _ingested_at timestamp",
    "orders": "order_id bigint, customer_id bigint, amount decimal(10,2), city string, "
              "_source_file string, _ingested_at timestamp",
}

ENTITIES = {"customers": CUSTOMERS, "orders": ORDERS}


class BatchPlan:
    """Bronze, silver, quarantine and gold plans for one source set and mode."""

    def __init__(self, spark: SparkSession, source_dir: str, mode: str = "drop",
                 rules: DataFrame | None = None, sources: SourceSet | CsvFolder | None = None):
        self.spark = spark
        self.sources = sources or SourceSet(spark, source_dir)
        self.mode = mode
        self._rules_df = rules

    @cached_property
    def rules_df(self) -> DataFrame:
        return self._rules_df if self._rules_df is not None else self.sources.table("quality_rules")

    @cached_property
    def _rule_sets(self) -> dict[str, RuleSet]:
        rows = [r.asDict() for r in self.rules_df.collect()]
        return {name: RuleSet.from_rows(name, rows) for name in ENTITIES}

    def rules(self, entity: str) -> RuleSet:
        return self._rule_sets[entity]

    def entity(self, name: str) -> Entity:
        return ENTITIES[name]

    # bronze -----------------------------------------------------------------
    def customers_bronze(self, keep_line: bool = False) -> DataFrame:
        return B.customers_bronze(self.sources.table("customer_rows"), keep_line)

    def orders_bronze(self, keep_line: bool = False) -> DataFrame:
        return B.orders_bronze(self.sources.table("order_rows"), keep_line)

    def bronze(self, entity: str, keep_line: bool = False) -> DataFrame:
        return self.customers_bronze(keep_line) if entity == "customers" else self.orders_bronze(keep_line)

    def feed_bronze(self) -> DataFrame:
        return B.feed_bronze(self.sources.table("customer_feed"))

    # deliveries -----------------------------------------------------------------
    def delivered(self, entity: str) -> DataFrame:
        """Judged rows of the delivery files of one entity."""
        typed, table = ((B.customers_bronze, "customer_deliveries") if entity == "customers"
                        else (B.orders_bronze, "order_deliveries"))
        return self.judged(entity, typed(self.sources.table(table)))

    # silver and quarantine ----------------------------------------------------
    def judged(self, entity: str, bronze: DataFrame | None = None) -> DataFrame:
        b = self.bronze(entity) if bronze is None else bronze
        return judge(b, ENTITIES[entity], self.rules(entity))

    def silver(self, entity: str, bronze: DataFrame | None = None) -> DataFrame:
        return silver_rows(self.judged(entity, bronze), self.rules(entity), self.mode)

    def rejected(self, entity: str, bronze: DataFrame | None = None) -> DataFrame:
        return rejected_rows(self.judged(entity, bronze), ENTITIES[entity], self.rules(entity))

    # gold -----------------------------------------------------------------------
    def gold(self) -> DataFrame:
        return G.customer_order_summary(self.silver("customers"), self.silver("orders"))
