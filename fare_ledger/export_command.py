"""Entry point for the scheduled daily export: ``python -m fare_ledger.export_command FARE``.

The only argument is the fare of an SL ride. All other settings come from ``settings.toml`` in the
working directory, or from the file specified by ``FARE_LEDGER_SETTINGS``.
"""

import io
import logging
import os
import sys
import tomllib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import SparkSession

from fare_ledger import __version__
from fare_ledger.functions.amounts import parse_amount_argument
from fare_ledger.jobs.export import ExportJob, open_journal
from fare_ledger.session import build_session
from fare_ledger.sources.feeds import deliver_feed
from fare_ledger.sources.filesystem import Folder
from fare_ledger.sources.tables import Tables

log = logging.getLogger("fare_ledger")

# Exit codes expected by the scheduler. A POSIX shell reports the failure code as 666 % 256 = 154.
EXIT_SUCCESS = 0
EXIT_FAILURE = 666

_LOG_FORMAT = "%(asctime)s %(levelname)s %(message)s"


@dataclass(frozen=True)
class Settings:
    """Paths and run timestamp for an export. Paths can be on any file system Spark supports."""

    data_dir: str
    journal_dir: str
    report_dir: str
    target_dir: str
    log_dir: str
    run_time: datetime = field(default_factory=datetime.now)
    ledger_dir: str | None = None

    @classmethod
    def load(cls, path: str) -> "Settings":
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))

    @classmethod
    def under(
        cls,
        folder: str,
        data_dir: str,
        run_time: datetime,
        ledger_dir: str | None = None,
    ) -> "Settings":
        """Create settings with all output directories under ``folder``."""
        output_dirs = (
            f"{folder}/{name}" for name in ("journal", "report", "target", "log")
        )
        return cls(data_dir, *output_dirs, run_time, ledger_dir)


def run(
    spark: SparkSession,
    settings: Settings,
    argv: Sequence[str],
    deliver: Callable = deliver_feed,
) -> int:
    """Run the export, write its log to the log directory, and return the exit code."""
    with _capture_run_log(Folder(spark, settings.log_dir)):
        try:
            log.info("fare_ledger %s started with %s", __version__, list(argv))
            if len(argv) != 1:
                raise ValueError(
                    "expected exactly one argument, the fare of an SL ride"
                )
            fare = parse_amount_argument(argv[0])
            tables = Tables(spark, settings.data_dir, settings.ledger_dir)
            store = open_journal(tables, settings.journal_dir)
            job = ExportJob(
                tables, store, settings.report_dir, settings.target_dir, deliver
            )
            job.run(settings.run_time, fare)
        except Exception:
            log.exception("the export failed and committed nothing")
            return EXIT_FAILURE
    return EXIT_SUCCESS


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format=_LOG_FORMAT)
    try:
        settings = Settings.load(
            os.environ.get("FARE_LEDGER_SETTINGS", "settings.toml")
        )
        spark = build_session("fare_ledger daily export")
        return run(spark, settings, sys.argv[1:] if argv is None else argv)
    except Exception:
        log.exception("the export could not be started or logged")
        return EXIT_FAILURE


@contextmanager
def _capture_run_log(folder: Folder) -> Iterator[None]:
    """Buffer package logs and write them as one file, since not all storage supports appends."""
    folder.create()
    file_name = f"export_{datetime.now():%Y%m%d_%H%M%S_%f}.log"
    buffer, previous_level = io.StringIO(), log.level
    handler = logging.StreamHandler(buffer)
    handler.setFormatter(logging.Formatter(_LOG_FORMAT))
    log.addHandler(handler)
    log.setLevel(logging.INFO)
    try:
        yield
    finally:
        log.removeHandler(handler)
        log.setLevel(previous_level)
        folder.publish(file_name, buffer.getvalue())


if __name__ == "__main__":
    sys.exit(main())
