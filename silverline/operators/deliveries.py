"""Runs and the delivery files they read: row counts per run, changes of gold, quarantine growth and age.

A run reads a set of delivery files, and most files are read by several runs. Rows are
therefore counted once per file, and runs add up the counts of their files; delivery rows
are never multiplied by the runs that read them. Runs of a pipeline are ordered by start
time, then run id.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions.parsing import whole_seconds_between
from silverline.operators.gold import TOTAL, filled_totals
from silverline.operators.quality import RuleSet, keep_condition, rejection_columns
from silverline.operators.runlog import completed_runs

RUN_ORDER = ("started_at", "update_id")


def run_files(run_sources: DataFrame) -> DataFrame:
    """Distinct (update_id, source_file) pairs."""
    return run_sources.select("update_id", "source_file").distinct()


def reading_runs(parsed: DataFrame, run_sources: DataFrame) -> DataFrame:
    """Completed runs that read files, with the pipeline's next such run (NULL for the last)."""
    runs = completed_runs(parsed).select("pipeline_name", "update_id", "started_at")
    order = Window.partitionBy("pipeline_name").orderBy(*RUN_ORDER)
    return runs.join(run_sources.select("update_id").distinct(), "update_id", "left_semi").withColumn(
        "next_update_id", F.lead("update_id").over(order))


def rows_per_file(judged: Mapping[str, tuple[DataFrame, RuleSet]]) -> DataFrame:
    """Rows that each delivery file gives to each silver and quarantine table."""
    parts = []
    for entity, (rows, rules) in judged.items():
        counts = rows.groupBy(F.col("_source_file").alias("source_file")).agg(
            F.count_if(keep_condition(rows, rules, "drop")).alias(f"{entity}_silver"),
            F.count_if(rejection_columns(rules)[0]).alias(f"{entity}_rejected"))
        parts.append(counts.unpivot("source_file", [f"{entity}_silver", f"{entity}_rejected"], "table_name", "rows"))
    return reduce(DataFrame.unionByName, parts)


def guarded_counts(runs: DataFrame, files: DataFrame, per_file: DataFrame, tables: tuple[str, ...],
                   tolerance_percent: int = 20) -> DataFrame:
    """Each run's rows per table against the pipeline's previous run, and the run readers see afterwards.

    A table passes unless its count moved by more than ``tolerance_percent`` of the previous
    count. A run is published when all its tables pass; otherwise the last published run of
    the pipeline stays visible. The first run of a pipeline always passes.
    """
    counted = files.join(per_file, "source_file").groupBy("update_id", "table_name").agg(F.sum("rows").alias("rows"))
    every = runs.select("pipeline_name", "update_id", "started_at",
                        F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"))
    per_table = Window.partitionBy("pipeline_name", "table_name").orderBy(*RUN_ORDER)
    so_far = Window.partitionBy("pipeline_name").orderBy(*RUN_ORDER)
    moved = F.abs(F.col("row_count") - F.col("previous_count")) * 100
    return (
        every.join(counted, ["update_id", "table_name"], "left")
        .withColumn("row_count", F.coalesce("rows", F.lit(0)).cast("bigint"))
        .withColumn("previous_count", F.lag("row_count").over(per_table))
        .withColumn("passed", F.coalesce(moved <= F.col("previous_count") * tolerance_percent, F.lit(True)))
        .withColumn("_published", F.min("passed").over(Window.partitionBy("pipeline_name", "update_id")))
        .withColumn("visible_update_id", F.last(F.when(F.col("_published"), F.col("update_id")), True).over(so_far))
        .select("pipeline_name", "update_id", "table_name", "row_count", "previous_count", "passed",
                "visible_update_id")
    )


def joined_and_left(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Files that a run reads and the pipeline's previous run did not (sign 1), or the other way round (-1)."""
    read = files.join(runs, "update_id")
    signs = read.select("update_id", "source_file", F.lit(1).alias("sign")).unionByName(
        read.where("next_update_id is not null")
        .select(F.col("next_update_id").alias("update_id"), "source_file", F.lit(-1).alias("sign")))
    return signs.groupBy("update_id", "source_file").agg(F.sum("sign").alias("sign")).where("sign != 0")


def gold_changes(runs: DataFrame, files: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct gold rows whose number of copies changed from a pipeline's previous run to this one.

    ``customers`` and ``orders`` are the silver rows of all delivery files. A file touches gold only
    when it joins or leaves a pipeline's runs, so rows are counted once per file and travel to their
    customer's partition once, with the list of these moves. There, running sums give how long a
    customer's rows and totals stayed as they were; where two such stretches overlap, gold held that
    row. A first run is compared with an empty table.
    """
    turn = F.row_number().over(Window.partitionBy("pipeline_name").orderBy(*RUN_ORDER))
    turns = F.broadcast(runs.select(F.struct("pipeline_name").alias("_pipeline"), "update_id", turn.alias("turn")))
    # turn 0, before the first run, moves nothing; every history starts there
    start = F.array(F.struct(F.lit(0).alias("turn"), F.lit(0).cast("bigint").alias("sign")))
    moves = joined_and_left(runs, files).join(turns, "update_id").groupBy("_pipeline", "source_file").agg(
        F.concat(start, F.collect_list(F.struct("turn", "sign"))).alias("moves"))
    customer, version = ["customer_id", "_pipeline"], ["customer_name", "city", "region"]

    def stretches(rows: DataFrame, keys: list[str], until: str, **sums: Column) -> DataFrame:
        """Sums over the files that a run reads, from the turn that changed them ``until`` the next."""
        per_file = rows.groupBy(F.col("_source_file").alias("source_file"), "customer_id", *keys).agg(
            *[total.alias(name) for name, total in sums.items()])
        moved = per_file.join(moves, "source_file").repartition(*customer).select(*customer, *keys, *sums, F.inline("moves"))
        order = Window.partitionBy(*customer, *keys).orderBy("turn")
        return moved.groupBy(*customer, *keys, "turn").agg(*[F.sum(F.col("sign") * F.col(c)).alias(c) for c in sums]).select(
            *customer, *keys, F.col("turn").alias(f"{until}_from"), F.lead("turn").over(order).alias(until),
            *[F.sum(c).over(order).alias(c) for c in sums])

    held = stretches(customers, version, "held", copies=F.count(F.lit(1))).where("copies != 0")
    totals = stretches(orders.where("customer_id is not null"), [], "kept", order_count=F.count(F.lit(1)), total_amount=F.sum("amount"))
    totals = totals.withColumn("total_amount", F.col("total_amount").cast(TOTAL)).withColumnsRenamed({c: f"_{c}" for c in customer})
    overlap = ((F.col("customer_id") == F.col("_customer_id")) & (F.col("_pipeline") == F.col("__pipeline"))
               & (F.col("held_from") < F.coalesce("kept", F.lit(2**31 - 1))) & (F.col("kept_from") < F.coalesce("held", F.lit(2**31 - 1))))
    came_and_went = F.array(F.struct(F.greatest("held_from", "kept_from").alias("turn"), F.col("copies").alias("change")),
                            F.struct(F.least("held", "kept").alias("turn"), (-F.col("copies")).alias("change")))
    gold = ["customer_id", *version, "order_count", "total_amount"]
    changes = held.join(totals, overlap, "left").select(
        "_pipeline", "customer_id", *version, *filled_totals(), F.inline(came_and_went)).where("turn is not null").groupBy(
        "_pipeline", "turn", *gold).agg(F.sum("change").alias("copies_change")).where("copies_change != 0")
    return changes.join(turns, ["_pipeline", "turn"]).select("_pipeline.pipeline_name", "update_id", *gold, "copies_change")


def gold_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers whose gold rows differ between two states of the gold table, with both states' figures."""
    gold = before.columns
    counted = before.withColumn("_after", F.lit(0)).unionByName(after.withColumn("_after", F.lit(1))).groupBy(*gold).agg(
        F.count_if(F.col("_after") == 0).alias("before"), F.count_if(F.col("_after") == 1).alias("after"))
    figures = {"order_count": "order_count", "total_amount": "total"}
    return counted.groupBy("customer_id").agg(
        F.sum("before").alias("gold_rows_before"), F.sum("after").alias("gold_rows_after"),
        *[F.max(F.when(F.col(side) > 0, F.col(c))).alias(f"{name}_{side}") for c, name in figures.items() for side in ("before", "after")],
        F.max(F.col("before") != F.col("after")).alias("_differs")).where("_differs").drop("_differs")


def quarantine_growth(runs: DataFrame, files: DataFrame, per_file: DataFrame) -> DataFrame:
    """Quarantined rows of the files that joined (positive) or left (negative) a run's source set.

    Every file counts +1 for the run that reads it and -1 for the pipeline's next run, so
    files read by both cancel out. Per run, the changes add up to the growth of its quarantine.
    """
    changed = joined_and_left(runs, files)
    quarantined = per_file.where(F.col("table_name").endswith("_rejected")).groupBy("source_file").agg(
        F.sum("rows").alias("rows")).where("rows > 0")
    return changed.join(quarantined, "source_file").join(runs, "update_id").select(
        "update_id", "source_file", "pipeline_name", (F.col("sign") * F.col("rows")).cast("bigint").alias("row_change"))


def quarantine_age(runs: DataFrame, files: DataFrame,
                   judged: Mapping[str, tuple[DataFrame, RuleSet, str]]) -> DataFrame:
    """Stays of keys in quarantine: unbroken series of a pipeline's runs that hold the key.

    Only runs that read a row with the key count. ``judged`` gives per entity the judged rows,
    the rules and the id column. Keys that are never quarantined leave before files meet runs.
    """
    keys = reduce(DataFrame.unionByName, [
        rows.where(F.col(id_column).isNotNull())
        .groupBy(F.lit(entity).alias("entity"), F.col(id_column).alias("row_id"),
                 F.col("_source_file").alias("source_file"))
        .agg(F.max(rejection_columns(rules)[0]).alias("held"))
        for entity, (rows, rules, id_column) in judged.items()])
    faulty = keys.where("held").select("entity", "row_id").distinct()
    key = ["entity", "row_id", "pipeline_name"]
    readings = (
        keys.join(faulty, ["entity", "row_id"], "left_semi")
        .join(files.join(runs.select("pipeline_name", *RUN_ORDER), "update_id"), "source_file")
        .groupBy(*key, *RUN_ORDER).agg(F.max("held").alias("held"))
    )
    order = Window.partitionBy(*key).orderBy(*RUN_ORDER)
    stays = (
        readings.withColumn("_next", F.lead("started_at").over(order))
        .withColumn("_stay", F.count_if(~F.col("held")).over(order))
        .where("held").groupBy(*key, "_stay")
        .agg(F.count(F.lit(1)).alias("runs"), F.min(F.struct(*RUN_ORDER)).alias("first"),
             F.max(F.struct(*RUN_ORDER, "_next")).alias("last"))
    )
    return stays.select(
        "entity", "row_id", F.col("first.update_id").alias("first_update_id"), "pipeline_name", "runs",
        F.col("first.started_at").alias("first_run_at"), F.col("last.started_at").alias("last_run_at"),
        F.col("last._next").alias("released_at"),
    ).withColumn("stay_seconds", whole_seconds_between("first_run_at", F.coalesce("released_at", "last_run_at")))
