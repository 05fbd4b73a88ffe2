"""All-or-nothing replacement of folder entries, with crash recovery.

New entries are staged in the sibling ``<folder>.incoming``, and replaced entries are backed up in
``<folder>.superseded``. A swap takes up to two renames per entry, so it first saves its plan in a
write-ahead record. The swap is committed only when a final rename closes that record.

The record is enough to roll back an interrupted swap: immediately after an error, or after a crash
by :func:`recover_swaps` or the next swap of any of the same entries. Until then, readers can detect
that the entries may be inconsistent. Nothing is ever deleted.

Swaps of different entries may run concurrently. Each entry supports one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from fare_ledger.sources.filesystem import Folder

log = logging.getLogger(__name__)

NamePredicate = Callable[[str], bool]

_CLOSED_RECORD_FILE = "_swap.json"


class UnfinishedSwapError(OSError):
    """Raised when requested entries are part of a pending swap from a running or killed job."""


class Swap:
    """A single replacement of folder entries. Stage them in ``drafts``, then :meth:`commit`."""

    def __init__(self, spark: SparkSession, folder: str, swap_id: str | None = None):
        self._spark = spark
        self._id = swap_id or uuid.uuid4().hex
        self._folder = Folder(spark, folder)
        uri = self._folder.uri
        self._records = _get_pending_swaps_folder(spark, uri)
        self._superseded = Folder(spark, f"{uri}.superseded/{self._id}")
        self.drafts = Folder(spark, f"{uri}.incoming/{self._id}")

    def commit(self, staged_names: Mapping[str, str]) -> None:
        """Move each target name's staged entry into place, creating the folder if it is missing."""
        recover_swaps(self._spark, self._folder.uri, lambda name: name in staged_names)
        for folder in (self._folder, self._records, self.drafts):
            folder.create()
        plan = {
            name: {"draft": staged_name, "replaces": name in self._folder}
            for name, staged_name in staged_names.items()
        }
        self._records.publish(self._id, json.dumps(plan))
        try:
            for name, step in plan.items():
                if step["replaces"]:
                    self._superseded.create()
                    self._folder.move(name, self._superseded, name)
                self.drafts.move(step["draft"], self._folder, name)
            self._close()
        except Exception:
            # If the final rename took effect despite the error, the swap is already committed.
            if self._id in self._records:
                self.take_back(plan)
            raise

    def take_back(self, plan: Mapping[str, dict]) -> None:
        """Roll back the steps of the plan that were applied. Safe to retry if interrupted."""
        self.drafts.create()
        for name, step in reversed(plan.items()):
            has_backup = name in self._superseded
            if name in self._folder and (has_backup or not step["replaces"]):
                self._folder.move(name, self.drafts, step["draft"])
            if has_backup:
                self._superseded.move(name, self._folder, name)
        self._close()

    def _close(self) -> None:
        self._records.move(self._id, self.drafts, _CLOSED_RECORD_FILE)


def _match_any_name(_name: str) -> bool:
    return True


def recover_swaps(
    spark: SparkSession, folder: str, name_filter: NamePredicate = _match_any_name
) -> list[str]:
    """Roll back swaps left pending by killed jobs and return the affected entry names.

    Only swaps with at least one name matching ``name_filter`` are rolled back, each in full.
    No running job may be replacing those entries.
    """
    names = []
    for swap_id, plan in _iter_pending_swaps(spark, folder):
        if any(map(name_filter, plan)):
            log.warning(
                "taking back an unfinished swap of %d entries in %s", len(plan), folder
            )
            Swap(spark, folder, swap_id).take_back(plan)
            names.extend(plan)
    return sorted(names)


def require_no_pending_swap(
    spark: SparkSession, folder: str, name_filter: NamePredicate = _match_any_name
) -> None:
    """Raise :class:`UnfinishedSwapError` if a name matching ``name_filter`` has a pending swap."""
    for _, plan in _iter_pending_swaps(spark, folder):
        if name := next(filter(name_filter, plan), None):
            raise UnfinishedSwapError(
                f"{name} in {folder} is being replaced; if that job has died, "
                "run it again or call fare_ledger.sources.swaps.recover"
            )


def _get_pending_swaps_folder(spark: SparkSession, uri: str) -> Folder:
    return Folder(spark, f"{uri}.incoming/open")


def _iter_pending_swaps(spark: SparkSession, folder: str) -> Iterator[tuple[str, dict]]:
    """Yield the ID and plan of each pending swap, skipping any that are closed concurrently."""
    pending_folder = _get_pending_swaps_folder(spark, Folder(spark, folder).uri)
    for swap_id in pending_folder.names():
        try:
            plan = json.loads(pending_folder.read(swap_id))
        except Py4JJavaError:
            if swap_id in pending_folder:
                raise
        else:
            yield swap_id, plan
