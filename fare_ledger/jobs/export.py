"""Daily export job: build a batch of messages, deliver its three feeds, then commit."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from fare_ledger.functions.feed_names import feed_name_for_cutoff
from fare_ledger.functions.times import business_cutoff_datetime, time_literal
from fare_ledger.operators.feed_content import (
    build_client_entries,
    build_history_entries,
    build_wallet_entries,
)
from fare_ledger.operators.joins import prune_to_key_ranges
from fare_ledger.operators.messages import (
    build_batch_messages,
    journaled_ids,
    get_pending_rows_bucketed,
)
from fare_ledger.schemas import (
    CLIENT_FEED,
    HISTORY_FEED,
    TOTAL_TYPE,
    WALLET_FEED,
    FeedLayout,
)
from fare_ledger.session import run_concurrently
from fare_ledger.sources.feeds import (
    deliver_feed,
    write_empty_feed,
    feed_figures,
    recover_feeds,
    write_feed,
)
from fare_ledger.sources.filesystem import Folder
from fare_ledger.sources.store import Change, Store
from fare_ledger.sources.tables import (
    EXPORTED_IDS,
    MESSAGES,
    OPENING_JOURNAL,
    Tables,
    read_committed_messages,
    read_journal,
)
from fare_ledger.workspace import materialize

log = logging.getLogger(__name__)

MANIFEST = "manifest"

_LAYOUTS = (CLIENT_FEED, WALLET_FEED, HISTORY_FEED)
_MANIFEST_SCHEMA = f"feed string, feed_name string, cutoff timestamp_ntz, records bigint, total {TOTAL_TYPE}"


def open_journal(tables: Tables, folder: str) -> Store:
    """Open the store that exports commit to, initializing it from ``tables.journal`` on first use.

    The store also tracks the exported message IDs, so exports do not need to scan the journal.
    For a store created by a release without that table, the IDs are backfilled once.
    """
    store = Store(tables.spark, folder)
    if OPENING_JOURNAL not in store:
        with store.commit() as change:
            run_concurrently(
                tables.spark,
                lambda: change.replace(OPENING_JOURNAL, tables.journal),
                lambda: _record_exported_ids(change, tables.journal),
            )
    elif EXPORTED_IDS not in store:
        with store.commit() as change:
            _record_exported_ids(change, read_journal(store))
    return store


def append_messages(
    tables: Tables, store: Store, cutoff: datetime, fare: Decimal
) -> DataFrame:
    """Commit and return the pending messages up to ``cutoff``, for its export to deliver later.

    Raises ``ValueError`` if there are pending messages but the cutoff was already exported.
    """
    messages = build_batch_messages(
        tables.ledger, store.read(EXPORTED_IDS), tables.wallets, cutoff, fare
    )
    with store.commit() as change:
        messages = change.append(MESSAGES, messages)
        if not messages.isEmpty():
            if str(cutoff) in store.progress.get("cutoffs", []):
                raise ValueError(
                    f"cutoff {cutoff} is exported already; use a later one"
                )
            change.progress["undelivered"] = sorted(
                _get_undelivered_cutoffs(store) | {str(cutoff)}
            )
            _record_exported_ids(change, messages)
    return messages


def read_manifest(store: Store, cutoff: datetime) -> DataFrame:
    """Return a cutoff's manifest: one row per delivered feed, or empty if it is not committed."""
    return store.read(MANIFEST, _MANIFEST_SCHEMA).filter(
        col("cutoff") == time_literal(cutoff)
    )


@dataclass(frozen=True)
class ExportJob:
    """Builds feeds from ``tables``, stages them in ``report_dir`` and delivers to ``target_dir``.

    The messages and manifest are committed atomically after the last delivery. A run that fails
    before then leaves the journal unchanged, so the next run exports its messages. A retry with the
    same cutoff overwrites the feeds. A run with a different cutoff first empties any history feed
    delivered by the failed run, so the receiver's folder never contains duplicate messages.

    ``deliver`` transfers a feed between the two paths; override it to use another transport.
    """

    tables: Tables
    store: Store
    report_dir: str
    target_dir: str
    deliver: Callable[[SparkSession, str, str, FeedLayout], None] = deliver_feed

    def run(self, run_time: datetime, fare: Decimal) -> bool:
        """Export through the end of the day before ``run_time``. Returns False if already done."""
        exported_ids = self.store.read(EXPORTED_IDS)
        return self._export(
            self.tables.ledger, exported_ids, business_cutoff_datetime(run_time), fare
        )

    def catch_up(
        self, first_run: datetime, last_run: datetime, fare: Decimal
    ) -> list[datetime]:
        """Backfill the daily runs in a period, each using the ledger as of its run time.

        Skips cutoffs that are already committed. Returns all cutoffs in the period.
        """
        days = range((last_run.date() - first_run.date()).days + 1)
        run_times = [first_run + timedelta(days=day) for day in days]
        # Compare the full ledger with the full journal once; each run then reads only the backlog.
        backlog = materialize(
            get_pending_rows_bucketed(self.tables.ledger, self.store.read(EXPORTED_IDS))
        )
        for run_time in run_times:
            backlog_as_of_run = backlog.filter(
                col("loaded_at") <= time_literal(run_time)
            )
            exported_ids = prune_to_key_ranges(
                self.store.read(EXPORTED_IDS), backlog_as_of_run, "id"
            )
            self._export(
                backlog_as_of_run,
                exported_ids,
                business_cutoff_datetime(run_time),
                fare,
            )
        return [business_cutoff_datetime(run_time) for run_time in run_times]

    def _export(
        self,
        ledger: DataFrame,
        exported_ids: DataFrame,
        cutoff: datetime,
        fare: Decimal,
    ) -> bool:
        committed = self.store.progress.get("cutoffs", [])
        if str(cutoff) in committed:
            log.info("cutoff %s is already committed; nothing to do", cutoff)
            return False
        undelivered = _get_undelivered_cutoffs(self.store)
        if (oldest := min(undelivered, default=str(cutoff))) < str(cutoff):
            raise ValueError(
                f"the messages created for cutoff {oldest} must be exported first"
            )
        log.info("exporting cutoff %s at a fare of %s", cutoff, fare)
        wallets = self.tables.wallets
        messages = build_batch_messages(ledger, exported_ids, wallets, cutoff, fare)
        with self.store.commit(cutoffs=[*committed, str(cutoff)]) as change:
            # Build the feed from the persisted messages so that it always matches the journal.
            messages = change.append(MESSAGES, messages)
            if str(cutoff) in undelivered:
                in_batch = col("batch_cutoff") == time_literal(cutoff)
                messages = messages.unionByName(
                    read_committed_messages(self.store).filter(in_batch)
                )
                change.progress["undelivered"] = sorted(undelivered - {str(cutoff)})
            feeds = [
                (CLIENT_FEED, build_client_entries(self.tables.holders, cutoff)),
                (WALLET_FEED, build_wallet_entries(wallets, cutoff)),
                (HISTORY_FEED, build_history_entries(messages)),
            ]
            self._begin_attempt(change, cutoff)
            run_concurrently(
                self.tables.spark,
                lambda: change.append(MANIFEST, self._publish(feeds, cutoff)),
                lambda: _record_exported_ids(change, messages),
            )
        log.info("committed cutoff %s", cutoff)
        return True

    def _begin_attempt(self, change: Change, cutoff: datetime) -> None:
        """Clean up the previous attempt if it failed, before recording the current attempt."""
        spark = self.tables.spark
        for folder, layout in product((self.report_dir, self.target_dir), _LAYOUTS):
            recover_feeds(spark, folder, layout)
        attempts = Folder(spark, f"{self.store.root}/_attempts")
        attempts.create()
        prior_attempts = attempts.names()
        current_feed = feed_name_for_cutoff(HISTORY_FEED, cutoff)
        last_attempt_failed = len(prior_attempts) > change.progress.get(
            "committed_attempt", 0
        )
        if (
            last_attempt_failed
            and (failed_feed := attempts.read(prior_attempts[-1])) != current_feed
        ):
            self._withdraw(failed_feed)
        attempt_number = change.progress["committed_attempt"] = len(prior_attempts) + 1
        attempts.publish(f"{attempt_number:010d}", current_feed)

    def _withdraw(self, name: str) -> None:
        """Overwrite an uncommitted history feed with an empty one if it was already delivered."""
        spark = self.tables.spark
        source = f"{self.report_dir}/{name}"
        if name in Folder(spark, self.target_dir):
            log.warning("withdrawing %s, which was delivered but never committed", name)
            write_empty_feed(spark, source, HISTORY_FEED)
            self.deliver(spark, source, f"{self.target_dir}/{name}", HISTORY_FEED)

    def _publish(
        self, feeds: list[tuple[FeedLayout, DataFrame]], cutoff: datetime
    ) -> DataFrame:
        """Write all feeds, deliver them in order, and return a manifest of the delivered files."""
        spark = self.tables.spark
        named_layouts = [
            (feed_name_for_cutoff(layout, cutoff), layout) for layout, _ in feeds
        ]
        writes = (
            partial(write_feed, entries, f"{self.report_dir}/{name}", layout)
            for (name, layout), (_, entries) in zip(named_layouts, feeds)
        )
        counts = run_concurrently(spark, *writes)
        for name, layout in named_layouts:
            self.deliver(
                spark, f"{self.report_dir}/{name}", f"{self.target_dir}/{name}", layout
            )
        reads = (
            partial(feed_figures, spark, f"{self.target_dir}/{name}", layout)
            for name, layout in named_layouts
        )
        manifest = []
        for (name, layout), written, delivered in zip(
            named_layouts, counts, run_concurrently(spark, *reads)
        ):
            if delivered.records != written:
                raise OSError(
                    f"{name}: {delivered.records} of {written} records were delivered"
                )
            log.info("delivered %s/%s with %d records", self.target_dir, name, written)
            manifest.append(
                struct(
                    lit(layout.feed).alias("feed"),
                    lit(name).alias("feed_name"),
                    time_literal(cutoff).alias("cutoff"),
                    lit(written).cast("bigint").alias("records"),
                    lit(str(delivered.total)).cast(TOTAL_TYPE).alias("total"),
                )
            )
        return spark.range(0, 1, 1, 1).select(inline(array(*manifest)))


def _record_exported_ids(change: Change, messages: DataFrame) -> None:
    change.add_keys(EXPORTED_IDS, journaled_ids(messages))


def _get_undelivered_cutoffs(store: Store) -> set[str]:
    """Return the cutoffs whose messages have been created but not yet exported."""
    return set(store.progress.get("undelivered", []))
