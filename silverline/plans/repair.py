"""Releases quarantined customers into the published tables of a medallion run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from silverline.operators import gold as G
from silverline.operators.quality import RuleSet
from silverline.operators.repair import repair_rejected
from silverline.session import new_run_id
from silverline.sources.tables import TableStore

RELEASED = "customers_released"


def release_repaired(store: TableStore, rules: RuleSet) -> DataFrame:
    """Move quarantined customers that the change feed can complete into silver and gold; the released rows.

    Only quarantine is rewritten. Silver and gold get new files beside their published ones, and one
    commit publishes all three, so readers find a row in quarantine or in silver, never in both. The
    released rows, with their gold figures, are the table ``customers_released`` of that commit.
    """
    run_id = new_run_id()
    silver, summary = store.read("customers_silver"), store.read("customer_order_summary")
    released, staying = repair_rejected(store.read("customers_rejected"), store.read("customers_current"), rules)
    moved = store.read_ref(store.write(f"{RELEASED}_rows", released, run_id))
    orders = store.read("orders_silver").join(moved.select("customer_id").distinct(), "customer_id", "left_semi")
    totals = G.order_rollup(orders)
    gold = G.with_order_totals(moved, totals).select(*summary.columns)
    report = moved.join(totals, "customer_id", "left").select(
        "customer_id", "customer_name", "city", "customer_email", "region", "repaired_columns", *G.filled_totals())
    paths = {
        RELEASED: store.write(RELEASED, report, run_id),
        "customers_rejected": store.write("customers_rejected", staying, run_id),
        "customers_silver": store.extend("customers_silver", moved.select(*silver.columns), run_id),
        "customer_order_summary": store.extend("customer_order_summary", gold, run_id),
    }
    store.commit(run_id, paths)
    return store.read_ref(paths[RELEASED])
