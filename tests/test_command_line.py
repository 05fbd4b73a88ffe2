import pytest

from fare_ledger.__main__ import main
from fare_ledger.plans.catalog import all_queries
from tests.support import at, ledger_row, collect_tuples, write_tables


def test_runs_query_with_parameters_and_saves_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        card_ledger=[ledger_row(1, "2020-01-01"), ledger_row(2, "2020-01-03")],
        wallets=[{"wallet_no": "W1", "series": "SL"}],
    )
    options = [
        "--cutoff",
        "2020-01-02",
        "--fare",
        "2.5",
        "--save",
        f"{tmp_path}/result",
    ]
    main(["create_messages", data_dir, *options])
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_tuples(saved_df, "doc_no", "credit_value") == [("1", 2.5)]


@pytest.mark.parametrize(
    "query", ["daily_export", "history_feed", "stream_daily_totals"]
)
def test_paths_are_not_treated_as_glob_patterns(spark, tmp_path, query):
    base_dir = tmp_path / "a [1] {b}"
    data_dir = write_tables(
        base_dir / "tables",
        card_ledger=[ledger_row(1)],
        message_journal=[{"doc_no": "2", "batch_cutoff": at("2017-08-01")}],
    )
    main(
        [
            query,
            data_dir,
            "--out-dir",
            f"{base_dir}/out",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() > 0


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(capsys.readouterr().out.split()) >= all_queries().keys()


def test_rejects_malformed_parameter(capsys):
    with pytest.raises(SystemExit):
        main(["create_messages", "tables", "--fare", "19,00"])
    assert "--fare" in capsys.readouterr().err
