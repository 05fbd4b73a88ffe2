"""Monitor the ledger and the journal for transactions that are not exported on time.

An *arrival* is the id and load time of an active ledger row. It is on time if a message with its id
has a cutoff between 24 hours before and 48 hours after the load time. A stream-stream join can only
emit unmatched rows with a watermark, which would drop late data. Statuses are therefore kept in a
table, where a late-arriving message can still clear an overdue status.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when
from pyspark.sql.streaming import DataStreamWriter

from fare_ledger.operators.joins import flag_presence, lookup_join, prune_to_batch_keys
from fare_ledger.operators.messages import with_ledger_id
from fare_ledger.sources.store import Change, Store
from fare_ledger.streaming.sinks import merge_into_store

EXPORTS = "exports"
UNMATCHED_ARRIVALS = "unmet_arrivals"

_WINDOW_START_EXPR = "loaded_at - INTERVAL 24 HOURS"
_DEADLINE_EXPR = "loaded_at + INTERVAL 48 HOURS"
_ARRIVAL_KEY = ["id", "loaded_at"]
_STATUS_SCHEMA = "id bigint, loaded_at timestamp_ntz, status string"


def monitor_exports(
    ledger: DataFrame, journal: DataFrame, folder: str
) -> DataStreamWriter:
    """Track a ``status`` for every arrival that had no on-time message when first processed.

    The status is ``undecided`` until the journal's latest cutoff passes the deadline, and then
    ``overdue``. It becomes ``met`` as soon as an on-time message is received. The two streams may
    interleave in any order.
    """
    arrivals = ledger.filter("d = 0").select(*_ARRIVAL_KEY)
    messages = with_ledger_id(journal).select("id", "batch_cutoff")
    events = arrivals.unionByName(messages, allowMissingColumns=True)
    return merge_into_store(events, folder, _update_statuses)


def read_overdue_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the arrivals marked overdue by :func:`monitor_exports`, with their ``deadline``."""
    statuses = Store(spark, folder).read(UNMATCHED_ARRIVALS, _STATUS_SCHEMA)
    return statuses.filter("status = 'overdue'").selectExpr(
        *_ARRIVAL_KEY, f"{_DEADLINE_EXPR} AS deadline"
    )


def _update_statuses(events: DataFrame, store: Store, change: Change) -> None:
    messages = events.filter("batch_cutoff IS NOT NULL").drop("loaded_at")
    messages = change.append(EXPORTS, messages.distinct().orderBy("id", "batch_cutoff"))
    previous_cutoff = lit(store.progress.get("latest_cutoff")).cast("timestamp_ntz")
    latest_cutoff = messages.select(
        greatest(F.max("batch_cutoff"), previous_cutoff).cast("string")
    ).first()[0]
    change.progress["latest_cutoff"] = latest_cutoff

    arrivals = events.filter("loaded_at IS NOT NULL").select(*_ARRIVAL_KEY)
    stored_statuses = store.read(UNMATCHED_ARRIVALS, _STATUS_SCHEMA)
    exports = messages
    if EXPORTS in store:
        # Only new arrivals need past messages, and only a new message can clear an overdue status.
        exports = messages.unionByName(
            prune_to_batch_keys(store.read(EXPORTS), arrivals, "id")
        )
        overdue = prune_to_batch_keys(
            stored_statuses.filter("status = 'overdue'"), messages, "id"
        )
        stored_statuses = stored_statuses.filter("status = 'undecided'").unionByName(
            overdue
        )
    pending = (
        arrivals.unionByName(stored_statuses, allowMissingColumns=True)
        .groupBy(*_ARRIVAL_KEY)
        .agg(F.max("status").alias("stored_status"))
    )
    status_expr = (
        when(col("met"), "met")
        .when(
            expr(_DEADLINE_EXPR) < lit(latest_cutoff).cast("timestamp_ntz"), "overdue"
        )
        .otherwise("undecided")
    )
    statuses = flag_presence(
        pending, _find_on_time_arrivals(pending, exports), _ARRIVAL_KEY, "met"
    )
    statuses = statuses.withColumn("status", status_expr)
    updates = statuses.filter("status != coalesce(stored_status, 'met')")
    change.upsert(
        UNMATCHED_ARRIVALS, updates.select(*_ARRIVAL_KEY, "status"), _ARRIVAL_KEY
    )


def _find_on_time_arrivals(arrivals: DataFrame, exports: DataFrame) -> DataFrame:
    """Return the arrivals that have an on-time message, possibly with duplicates.

    The window is longer than a day, so it is enough to check each day's first and last cutoff.
    An arrival therefore joins to at most four rows, however many messages share its id.
    """
    daily_cutoffs = exports.groupBy("id", expr("date(batch_cutoff) AS day")).agg(
        F.min("batch_cutoff").alias("first_cutoff"),
        F.max("batch_cutoff").alias("last_cutoff"),
    )
    arrival_days = arrivals.selectExpr(
        *_ARRIVAL_KEY,
        f"explode(sequence(date({_WINDOW_START_EXPR}), date({_DEADLINE_EXPR}))) AS day",
    )
    in_window = f"BETWEEN {_WINDOW_START_EXPR} AND {_DEADLINE_EXPR}"
    matches = lookup_join(arrival_days, daily_cutoffs, ["id", "day"], "inner")
    return matches.filter(f"first_cutoff {in_window} OR last_cutoff {in_window}")
