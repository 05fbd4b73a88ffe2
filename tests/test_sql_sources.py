"""Tests for database extracts and parameterized SQL. The database is embedded and opens no port."""

import os
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from fare_ledger.sources.statements import run_statement
from fare_ledger.sources.tables import Tables
from tests.support import at, make_input_df, ledger_row, collect_tuples


@pytest.fixture(scope="module")
def connection(spark, awkward_dir):
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    options = {"url": "jdbc:derby:memory:extract_tests;create=true"}
    ledger_df = Tables(spark, awkward_dir).ledger
    renamed_df = ledger_df.toDF(*(column.upper() for column in ledger_df.columns))
    renamed_df.write.format("jdbc").options(**options, dbtable="ledger").save()
    return options


def test_parameters_bind_as_typed_values_and_prevent_sql_injection(spark):
    # Synthetic card numbers that mimic SQL injection attempts.
    cards = ["0' OR '1'='1", "\\' OR 1=1 --", ":time {x} ${x}", "C1"]
    timestamp = "2017-08-13 00:30"
    tables = {
        "t": make_input_df(
            spark, "card_ledger", [ledger_row(1, timestamp, card_num=c) for c in cards]
        )
    }
    statement = """
        WITH paid AS (SELECT * FROM t WHERE credit_value >= :amount)
        SELECT card_num FROM paid WHERE card_num = :card AND date_of = :time -- a closing remark"""
    for card in cards:
        params = {"card": card, "time": at(timestamp), "amount": Decimal("10.00")}
        assert collect_tuples(run_statement(spark, statement, params, tables)) == [
            (card,)
        ]
    shifted_params = params | {"time": at(timestamp) + timedelta(hours=1)}
    assert collect_tuples(run_statement(spark, statement, shifted_params, tables)) == []


def test_missing_parameter_raises_without_leaking_temp_views(spark):
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        run_statement(
            spark, "SELECT :given, :missing FROM t", {"given": 1}, {"t": spark.range(1)}
        )
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize("ending", ["", ";", " ;\n", "; -- done"])
def test_statement_allows_trailing_semicolon(spark, ending):
    result_df = run_statement(
        spark, f"SELECT '; --'{ending}", {}, {"t": spark.range(1)}
    )
    assert collect_tuples(result_df) == [("; --",)]
