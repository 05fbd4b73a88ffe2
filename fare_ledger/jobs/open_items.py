"""Open-item register: an unmatched feed operation opens an item; a late ledger row clears it."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit

from fare_ledger.functions.times import time_literal
from fare_ledger.jobs.loads import filter_arrived_since, loaded_until
from fare_ledger.operators.joins import absent_from, lookup_join, prune_to_batch_keys
from fare_ledger.operators.matching import MATCH_KEYS, to_keyed_ledger, with_ledger_keys
from fare_ledger.operators.records import RECORD_KEY, parse_operations
from fare_ledger.sources.store import Store
from fare_ledger.workspace import materialize

REGISTER = "register"

# A late ledger row timestamped at the previous run's watermark can invalidate a stored item.
_IS_ITEM = "cleared_at IS NULL OR cleared_at > opened_at"


def update_register(
    files: DataFrame,
    ledger: DataFrame,
    wallets: DataFrame,
    store: Store,
    until: datetime,
) -> bool:
    """Update the register with data received by ``until``. Returns False if there is nothing to do.

    An operation opens an item unless a matching ledger row was loaded by the time its file arrived.
    Only files received since the last run are parsed. The ledger is pruned to the items' IDs and,
    for already open items, to rows loaded since that run. Only new and newly cleared items are
    upserted.
    """
    watermark = loaded_until(store)
    if watermark and until < watermark:
        return False
    operations = parse_operations(
        filter_arrived_since(files, "received_at", watermark, until)
    )
    candidates = materialize(
        with_ledger_keys(operations, wallets).selectExpr(
            *RECORD_KEY, "doc_no", *MATCH_KEYS, "received_at AS opened_at"
        )
    )
    keyed_ledger = to_keyed_ledger(
        filter_arrived_since(ledger, "loaded_at", None, until)
    )
    updates = _with_cleared_at(candidates, keyed_ledger).filter(_IS_ITEM)
    if watermark:
        register = store.read(REGISTER)
        items_at_watermark = register.filter(
            col("opened_at") == time_literal(watermark)
        )
        open_items = materialize(
            register.filter("cleared_at IS NULL").drop("cleared_at")
        )
        cleared = _with_cleared_at(
            open_items,
            filter_arrived_since(keyed_ledger, "loaded_at", watermark, until),
        )
        updates = absent_from(updates, items_at_watermark, RECORD_KEY)
        updates = updates.unionByName(cleared.filter("cleared_at IS NOT NULL"))
    if until == watermark and updates.isEmpty():
        return False
    with store.commit(loaded_until=str(until)) as change:
        change.upsert(REGISTER, updates, RECORD_KEY)
    return True


def read_register(store: Store, today: date) -> DataFrame:
    """Return all items with their calendar days open, counted up to ``today`` if not cleared."""
    end_date = coalesce(col("cleared_at").cast("date"), lit(today))
    days_open = datediff(end_date, col("opened_at").cast("date"))
    items = store.read(REGISTER).filter(_IS_ITEM)
    return items.select(
        *RECORD_KEY, "doc_no", "opened_at", "cleared_at", days_open.alias("days_open")
    )


def _with_cleared_at(items: DataFrame, ledger: DataFrame) -> DataFrame:
    ledger = prune_to_batch_keys(ledger, items, "base_id")
    first_load_times = ledger.groupBy(*MATCH_KEYS).agg(
        F.min("loaded_at").alias("cleared_at")
    )
    return lookup_join(items, first_load_times, MATCH_KEYS)
