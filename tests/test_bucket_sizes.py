"""Every job that stores a ledger must bound its key buckets, limiting the keys held per task."""

import pyarrow.parquet as pq
import pytest

from fare_ledger.plans.ledger import queries as ledger
from fare_ledger.plans.routine import queries as routine
from fare_ledger.plans.streams import queries as streams
from fare_ledger.sources import buckets
from fare_ledger.sources.tables import LEDGER_KEYS
from tests.support import ledger_row, write_tables

JOBS = [
    routine.correct_export_reconcile,
    ledger.correction_history,
    ledger.deactivate_card,
    ledger.deactivate_cards_bulk,
    ledger.deactivation_undo,
    streams.stream_deactivations,
]


@pytest.mark.parametrize("job", JOBS)
def test_compressible_keys_do_not_create_oversized_buckets(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(buckets, "BYTES_PER_BUCKET", 150_000)
    data_dir = write_tables(
        tmp_path / "tables", card_ledger=[*map(ledger_row, range(5000))]
    )
    job(spark, data_dir, out_dir=f"{tmp_path}/out")
    files = (tmp_path / "out").glob(f"**/{LEDGER_KEYS}/**/*.parquet")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == 5000 and max(row_counts) < 600
