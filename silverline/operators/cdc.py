"""Change-data capture: winners per key, current state, history and feed audits.

The winning change of a key is the maximum of one struct per change,
``(sequence_num, is_delete, customer_name, city, customer_email)``. Struct
ordering compares field by field with NULL lowest, which is exactly the
tie-break: highest sequence, then an exact ``'DELETE'``, then the greatest
values in text order. Because ``max`` is associative and idempotent:

* it runs as a partial (map-side) aggregate, so a key that changes millions of
  times is combined before the shuffle instead of landing in one task;
* arrival order, batching and replays cannot change the answer, which is what
  makes the incremental job (:mod:`silverline.streaming.cdc`) a plain merge
  of the stored state with each new batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions.parsing import parse_long, trim_spaces, utc_date
from silverline.functions.region import region_of
from silverline.session import shared_dir

KEY = "customer_id"
SEQ = "sequence_num"
VALUE_COLUMNS = ("customer_name", "city", "customer_email")
DELETE = "DELETE"


def is_delete(change_type: str | Column = "change_type") -> Column:
    c = F.col(change_type) if isinstance(change_type, str) else change_type
    return F.coalesce(c == F.lit(DELETE), F.lit(False))


def applicable(bronze: DataFrame) -> DataFrame:
    """Feed rows that can be applied: key and sequence both present."""
    return bronze.filter(F.col(KEY).isNotNull() & F.col(SEQ).isNotNull())


def unusable_changes(bronze: DataFrame) -> DataFrame:
    """Feed rows that cannot be applied: key or sequence missing."""
    return bronze.filter(F.col(KEY).isNull() | F.col(SEQ).isNull())


def _change_struct() -> Column:
    return F.struct(
        F.col(SEQ).alias(SEQ),
        is_delete().alias("is_deleted"),
        *[F.col(c).alias(c) for c in VALUE_COLUMNS],
    )


def _flatten(df: DataFrame) -> DataFrame:
    return df.select(KEY, *[F.col(f"w.{c}").alias(c) for c in VALUE_COLUMNS],
                     F.col(f"w.{SEQ}").alias(SEQ), F.col("w.is_deleted").alias("is_deleted"))


def state_with_tombstones(bronze: DataFrame) -> DataFrame:
    """Winning change per key, deletes kept (``is_deleted``) as tombstones."""
    return _flatten(applicable(bronze).groupBy(KEY).agg(F.max(_change_struct()).alias("w")))


def merge_states(*states: DataFrame) -> DataFrame:
    """Combine keyed states (same columns as :func:`state_with_tombstones`)."""
    u = states[0]
    for s in states[1:]:
        u = u.unionByName(s)
    w = F.struct(F.col(SEQ), F.col("is_deleted"), *[F.col(c) for c in VALUE_COLUMNS])
    return _flatten(u.groupBy(KEY).agg(F.max(w).alias("w")))


def current_from_state(state: DataFrame) -> DataFrame:
    """Current table: live keys of a state, change columns stripped."""
    return state.filter(~F.col("is_deleted")).select(KEY, *VALUE_COLUMNS)


def current_state(bronze: DataFrame) -> DataFrame:
    """SCD type 1 current table from a (batch) change feed."""
    return current_from_state(state_with_tombstones(bronze))


def state_as_of(bronze: DataFrame, as_of_sequence: int) -> DataFrame:
    """Current table as it stood once every change up to ``as_of_sequence`` applied."""
    return current_state(bronze.filter(F.col(SEQ) <= F.lit(as_of_sequence)))


def known_on(bronze: DataFrame, asked: DataFrame, date: str) -> DataFrame:
    """Current row of each distinct (customer_id, ``date``) of ``asked``, by the changes delivered until that day.

    ``bronze`` has the feed's ``delivered_at``. Pairs of unknown or by then deleted customers are left
    out. Changes and questions are first reduced to one row per customer and day, so the running
    maximum of a customer never holds more rows than there are days.
    """
    changes = applicable(bronze).select(KEY, utc_date("delivered_at").alias(date), _change_struct().alias("w"), F.lit(False).alias("asked"))
    questions = asked.where(F.col(KEY).isNotNull() & F.col(date).isNotNull()).select(KEY, date, F.lit(True).alias("asked"))
    days = changes.unionByName(questions, allowMissingColumns=True).groupBy(KEY, date).agg(
        F.max("w").alias("w"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy(KEY).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("w", F.max("w").over(so_far)).where("asked and not w.is_deleted").select(
        KEY, date, *[F.col(f"w.{c}").alias(c) for c in VALUE_COLUMNS])


def order_customer_versions(orders: DataFrame, bronze: DataFrame) -> DataFrame:
    """Landed orders with their customer's name, city and region as known on the order date.

    A landed customer id is ``C`` and the number that the feed uses. A change counts from its
    delivery on; among delivered changes the sequence decides. Orders without a known customer
    keep NULL in all three columns.
    """
    number = F.when(F.col("customer_id").startswith("C"), parse_long(F.substr("customer_id", F.lit(2))))
    placed = orders.select("order_id", F.col("customer_id").alias("_landed_id"), "order_date", "amount", number.alias(KEY))
    known = known_on(bronze, placed, "order_date").select(
        KEY, "order_date", "customer_name", "city", region_of(trim_spaces("city")).alias("customer_region"))
    return placed.join(known, [KEY, "order_date"], "left").select(
        "order_id", F.col("_landed_id").alias("customer_id"), "order_date", "amount", "customer_name", "city", "customer_region")


def _per_sequence(bronze: DataFrame) -> DataFrame:
    """The winning change per (key, sequence)."""
    return applicable(bronze).groupBy(KEY, SEQ).agg(
        F.max(F.struct(is_delete().alias("is_deleted"), *VALUE_COLUMNS)).alias("w")).select(KEY, SEQ, "w.*")


def scd2_history(bronze: DataFrame) -> DataFrame:
    """Type 2 history: one version per non-delete change, valid until the next change.

    Changes sharing a sequence are first reduced to their winner (same rule as
    the current table, again as a partial aggregate). The remaining per-key
    ordering is a window over at most one row per (key, sequence).
    """
    ordered = beside_in_key(_per_sequence(bronze), KEY, SEQ, SEQ, "valid_to")
    return ordered.filter(~F.col("is_deleted")).select(
        KEY, *VALUE_COLUMNS, F.col(SEQ).alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def beside_in_key(df: DataFrame, key: str, order: str, value: str | Column, out: str, following: bool = True) -> DataFrame:
    """Add ``out``: ``value`` of the next (or previous) row of the same ``key`` by ``order``, NULL at the end.

    ``order`` must be unique within a key. A plain per-key window would sort a key's whole
    history in one task. Rows are range-partitioned by (key, order) instead, so a long history
    lies in several ranges; the window runs within each range, and rows at the edge of a range
    take their neighbour from a table with one row per (key, range). The ranged rows are
    checkpointed once, so both parts see the same ranges.
    """
    shared_dir(df.sparkSession)
    step, edge = (F.lead, F.min) if following else (F.lag, F.max)
    ranged = df.repartitionByRange(key, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    row = F.struct(F.col(order).alias("at"), (F.col(value) if isinstance(value, str) else value).alias("value"))
    edges = ranged.groupBy(key, "_range").agg(edge(row).alias("_edge"))
    beyond = edges.select(key, "_range", step("_edge").over(Window.partitionBy(key).orderBy("_range")).alias("_beyond"))
    return (
        ranged.withColumn("_beside", step(row).over(Window.partitionBy(key, "_range").orderBy(order)))
        .join(beyond, [key, "_range"])
        .withColumn(out, F.coalesce("_beside", "_beyond")["value"])
        .drop("_range", "_beside", "_beyond")
    )


def cosmetic_changes(bronze: DataFrame) -> DataFrame:
    """Changes that differ from the key's previous change only in letter case or surrounding spaces.

    One row per changed column. Deletes are never cosmetic, nor is the change after one.
    """
    def plain(c: Column) -> Column:
        return F.lower(F.btrim(c, F.lit(" ")))

    rows = beside_in_key(_per_sequence(bronze), KEY, SEQ, F.struct("is_deleted", *VALUE_COLUMNS), "old", following=False)
    same = [plain(F.col(f"old.{c}")).eqNullSafe(plain(F.col(c))) for c in VALUE_COLUMNS]
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"),
                                 F.col(c).alias("new_value")) for c in VALUE_COLUMNS])
    old, new = F.col("old_value"), F.col("new_value")
    return (
        rows.where(F.col("old").isNotNull() & ~F.col("is_deleted") & ~F.col("old.is_deleted"))
        .where(same[0] & same[1] & same[2])
        .select(KEY, SEQ, F.inline(columns)).where(~old.eqNullSafe(new))
        .select(KEY, SEQ, "column_name", "old_value", "new_value",
                (F.btrim(old, F.lit(" ")) != F.btrim(new, F.lit(" "))).alias("case_differs"),
                (F.lower(old) != F.lower(new)).alias("spaces_differ"))
    )


def feed_rejects(raw_feed: DataFrame) -> DataFrame:
    """Raw feed rows whose key or sequence is missing or not a 64-bit integer."""
    bad_key = parse_long("customer_id").isNull()
    bad_seq = parse_long("sequence_num").isNull()
    reason = F.concat_ws(", ", F.when(bad_key, F.lit("NULL_KEY")), F.when(bad_seq, F.lit("NULL_SEQUENCE")))
    return raw_feed.filter(bad_key | bad_seq).select(
        "source_file", "line_no", "customer_id", "sequence_num", reason.alias("reject_reason"))


def late_changes(raw_feed: DataFrame) -> DataFrame:
    """Changes delivered after a later change of the same key had already arrived.

    Per key, the highest sequence seen in strictly earlier deliveries comes from
    a running maximum over one row per (key, delivery time), so the window never
    holds more than a key's number of deliveries.
    """
    typed = raw_feed.select(
        "source_file", "line_no", "delivered_at",
        parse_long("customer_id").alias(KEY), parse_long("sequence_num").alias(SEQ),
    ).filter(F.col(KEY).isNotNull() & F.col(SEQ).isNotNull())
    per_delivery = typed.groupBy(KEY, "delivered_at").agg(F.max(SEQ).alias("_max_seq"))
    w = Window.partitionBy(KEY).orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_delivery.select(KEY, "delivered_at", F.max("_max_seq").over(w).alias("max_earlier_sequence"))
    return (
        typed.join(earlier, [KEY, "delivered_at"])
        .filter(F.col(SEQ) < F.col("max_earlier_sequence"))
        .select("source_file", "line_no", KEY, SEQ, "max_earlier_sequence")
    )


def delivery_stats(raw_feed: DataFrame) -> DataFrame:
    """Per delivered file: rows by change type, rejected rows and late rows."""
    flagged = raw_feed.select(
        "source_file", "delivered_at", "line_no", "change_type",
        (parse_long("customer_id").isNull() | parse_long("sequence_num").isNull()).alias("_rejected"),
    )
    late = late_changes(raw_feed).groupBy("source_file").agg(F.count(F.lit(1)).alias("late"))
    ct = F.col("change_type")
    stats = flagged.groupBy("source_file").agg(
        F.min("delivered_at").alias("delivered_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ct == "INSERT").alias("inserts"),
        F.count_if(ct == "UPDATE").alias("updates"),
        F.count_if(ct == "DELETE").alias("deletes"),
        F.count_if(ct.isNull() | ~ct.isin("INSERT", "UPDATE", "DELETE")).alias("other_types"),
        F.count_if("_rejected").alias("rejected"),
    )
    return stats.join(late, "source_file", "left").select(
        "source_file", "delivered_at", "rows", "inserts", "updates", "deletes", "other_types", "rejected",
        F.coalesce(F.col("late"), F.lit(0)).cast("bigint").alias("late"),
    )


def current_vs_silver(current: DataFrame, customers_silver: DataFrame) -> DataFrame:
    """Reconcile change-fed current rows with batch silver rows by customer_id.

    ``same`` (dropped from the output) when some silver row of the id equals the
    current row after trimming spaces from its name and city, NULL equal to
    NULL; otherwise ``differs``, ``only_current`` or ``only_silver``.
    """
    cur = current.select(KEY, trim_spaces("customer_name").alias("n"), trim_spaces("city").alias("c"),
                         F.col("customer_email").alias("e"))
    sil = customers_silver.filter(F.col(KEY).isNotNull()).select(
        KEY, F.col("customer_name").alias("sn"), F.col("city").alias("sc"), F.col("customer_email").alias("se"))
    matched = (
        cur.join(sil, KEY)
        .filter(F.col("n").eqNullSafe(F.col("sn")) & F.col("c").eqNullSafe(F.col("sc"))
                & F.col("e").eqNullSafe(F.col("se")))
        .select(KEY).distinct().withColumn("_same", F.lit(True))
    )
    cur_ids = cur.select(KEY).distinct().withColumn("_cur", F.lit(True))
    sil_ids = sil.select(KEY).distinct().withColumn("_sil", F.lit(True))
    status = (
        F.when(F.col("_sil").isNull(), F.lit("only_current"))
        .when(F.col("_cur").isNull(), F.lit("only_silver"))
        .when(F.col("_same").isNotNull(), F.lit("same"))
        .otherwise(F.lit("differs"))
    )
    return (
        cur_ids.join(sil_ids, KEY, "full_outer").join(matched, KEY, "left")
        .select(KEY, status.alias("status")).filter(F.col("status") != "same")
    )


def change_hotspots(bronze: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` keys with the most applicable changes: counts by kind and share of all changes.

    Counting is a partial aggregate per key; the ranking is a per-task top-n
    before one merge, so only ``n`` rows per task move. The share is relative to
    the total computed in the same aggregate pass (a window over the small
    per-key result).
    """
    ok = applicable(bronze)
    per_key = ok.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(is_delete()).alias("deletes"),
        F.count_distinct(SEQ).alias("distinct_sequences"),
        F.min(SEQ).alias("first_sequence"),
        F.max(SEQ).alias("last_sequence"),
    )
    # the single-row total is attached by an equi-join on a constant key (one broadcast row)
    total = ok.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    top = per_key.orderBy(F.col("changes").desc(), F.col(KEY).asc()).limit(n).withColumn("_k", F.lit(1))
    return top.join(F.broadcast(total), "_k").select(
        F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col(KEY).asc())).cast("int").alias("rank"),
        KEY, "changes", "deletes", "distinct_sequences", "first_sequence", "last_sequence",
        (F.col("changes") / F.col("_total")).alias("share_of_feed"),
    )
