"""Operational pipelines in which each job reads the previous job's persisted output."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fare_ledger.functions.feed_names import feed_name_for_cutoff
from fare_ledger.functions.times import business_cutoff_datetime
from fare_ledger.functions.wallets import RIDE_TYPE
from fare_ledger.jobs.carrier_statements import (
    issue_statements,
    read_statements,
    build_monthly_records,
)
from fare_ledger.operators.joins import (
    count_matches,
    flag_presence,
    prune_to_batch_keys,
)
from fare_ledger.operators.matching import (
    MATCH_KEYS,
    find_matched_keys,
    with_ledger_keys,
)
from fare_ledger.operators.records import parse_operations
from fare_ledger.plans import defaults
from fare_ledger.plans.export import queries as export
from fare_ledger.plans.ledger import queries as ledger
from fare_ledger.schemas import HISTORY_FEED, OPERATION_COLUMNS
from fare_ledger.sources.feeds import read_feed_parts
from fare_ledger.sources.tables import Tables
from fare_ledger.workspace import materialize, new_temp_path

CARD_PERIODS = (
    (defaults.POOLED_CARD, "28.08.2017", "29.08.2017"),
    (defaults.POOLED_CARD, "30.08.2017", "31.08.2017"),
)


def correct_export_reconcile(
    spark: SparkSession,
    data_dir: str,
    *,
    card_periods: Sequence[tuple[str, str, str]] = CARD_PERIODS,
    run_time: datetime = defaults.RUN_TIME,
    fare: str = "19",
    out_dir: str | None = None,
) -> DataFrame:
    """Correct and export the ledger, then reconcile the history feed with the ledger and journal.

    Applies all deactivation requests, then each entry of ``card_periods`` in order. Returns every
    delivered operation with a ``matched`` flag and a ``journal_rows`` count. A failed step aborts
    the pipeline, and rerunning the same day does not export duplicates.
    """
    out_dir = out_dir or new_temp_path(spark, "day")
    tables = Tables(spark, data_dir, f"{out_dir}/ledger", f"{out_dir}/journal")
    ledger.deactivate_cards_bulk(spark, data_dir, out_dir=tables.ledger_dir)
    for card, start, end in card_periods:
        ledger.deactivate_card(
            spark,
            data_dir,
            card_num=card,
            date_from=start,
            date_to=end,
            out_dir=tables.ledger_dir,
        )
    export.daily_export(
        spark,
        data_dir,
        run_time=run_time,
        fare=fare,
        ledger_dir=tables.ledger_dir,
        out_dir=out_dir,
    )

    history_path = f"{out_dir}/target/{feed_name_for_cutoff(HISTORY_FEED, business_cutoff_datetime(run_time))}"
    delivered = parse_operations(read_feed_parts(spark, history_path, HISTORY_FEED))
    keyed = materialize(with_ledger_keys(delivered, tables.wallets))
    messages = prune_to_batch_keys(tables.journal, keyed, "doc_no")
    flagged = flag_presence(
        keyed, find_matched_keys(keyed, tables.ledger_keys), MATCH_KEYS, "matched"
    )
    return count_matches(flagged, messages, ["doc_no"], "journal_rows").select(
        "feed_name", *OPERATION_COLUMNS, "matched", "journal_rows"
    )


def carrier_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = defaults.CUTOFF.date(),
    tran_type: str = RIDE_TYPE,
    fare: str = "19",
    journal_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the month-end close and issue each carrier a statement of its credited rides.

    ``month`` is any date in the target month. The month's final export runs first, unless
    ``journal_dir`` points to a store that already contains it. Feeds for committed batches are
    written to ``<out_dir>/history`` and the statements built from them to ``<out_dir>/statements``.
    Returns all records read back from the statements.
    """
    out_dir = out_dir or new_temp_path(spark, "month")
    if journal_dir is None:
        next_month = (month.replace(day=1) + timedelta(days=31)).replace(day=1)
        run_time = datetime.combine(next_month, defaults.RUN_TIME.time())
        export.daily_export(
            spark, data_dir, run_time=run_time, fare=fare, out_dir=out_dir
        )
    tables = Tables(spark, data_dir, journal_dir=journal_dir or f"{out_dir}/journal")
    records = build_monthly_records(tables.journal, month, f"{out_dir}/history")
    issue_statements(
        records, tables.merchants, month, tran_type, f"{out_dir}/statements"
    )
    return read_statements(spark, f"{out_dir}/statements", month)
