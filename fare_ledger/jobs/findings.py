"""Persist feed search results together with rejected files and records."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from fare_ledger.operators.records import (
    RECORD_ERRORS,
    raise_on_first_error,
    select_operations,
)
from fare_ledger.operators.shredding import FILE_ERRORS
from fare_ledger.sources.store import Store

log = logging.getLogger(__name__)

FINDINGS = "findings"


def store_findings(
    validated: DataFrame, store: Store, strict: bool = False
) -> DataFrame:
    """Persist validated records, log the reject counts and return the operations.

    Callers should filter the operations but retain the rejects, so that a single pass over the
    documents produces both the result and the error report. With ``strict``, a zero-length or
    malformed file or an invalid record raises ``FeedError`` with the file name.
    """
    reject_counts = Observation()
    observed = validated.observe(
        reject_counts,
        expr("count_if(reason IS NOT NULL AND position IS NULL) AS files"),
        expr("count_if(reason IS NOT NULL AND position IS NOT NULL) AS records"),
    )
    stored = store.snapshot(FINDINGS, observed)
    bad_file_count = reject_counts.get["files"]
    bad_record_count = reject_counts.get["records"]
    if bad_file_count or bad_record_count:
        log.warning(
            "unusable files: %d, bad records: %d; kept in %s",
            bad_file_count,
            bad_record_count,
            store.root,
        )
        if strict:
            raise_on_first_error(
                stored.filter(col("reason").isin(*FILE_ERRORS, *RECORD_ERRORS))
            )
    return select_operations(stored)
