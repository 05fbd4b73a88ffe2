"""Test helpers for building input tables and comparing results."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fare_ledger.functions.wallets import RIDE_TYPE
from fare_ledger.plans.sql import build_reference_sql
from fare_ledger.schemas import HISTORY_FEED, TABLE_SCHEMAS, to_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

at = datetime.fromisoformat


def ledger_row(row_id, date_of="2017-08-30 08:00:00", **values):
    """Build a ledger row for an active ride on card C1, with ``values`` overriding the defaults."""
    return {
        "id": row_id,
        "date_of": date_of and at(date_of),
        "card_num": "C1",
        "d": 0,
        "credit_value": Decimal("10.00"),
        "tran_type": RIDE_TYPE,
        "debit_wallet_no": "W1",
        "credit_wallet_no": "KT1",
        "loaded_at": at("2017-08-30 09:00:00"),
    } | values


def record(**fields):
    """Serialize a history record's string fields to XML, omitting nulls."""
    elements = (
        f"<{tag}>{escape(fields[column])}</{tag}>"
        for column, tag in HISTORY_FEED.elements.items()
        if fields.get(column) is not None
    )
    return f"<OPER>{''.join(elements)}</OPER>"


def make_feed_file(file_name, *records, received_at="2017-08-31 10:00:00"):
    return document(file_name, f"<LIST>{''.join(records)}</LIST>", received_at)


def document(file_name, xml_text, received_at="2017-08-31 10:00:00"):
    return {
        "file_name": file_name,
        "received_at": at(received_at),
        "xml_text": xml_text,
    }


def make_arrow_table(name, rows):
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(spark, name, rows):
    """Create a DataFrame for the named input table, filling missing columns with null."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(TABLE_SCHEMAS[name])
    )


def make_df_from_tuples(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    types = dict(field.split() for field in schema.split(", "))
    columns = map(
        pa.array, zip(*rows), (ARROW_TYPES[dtype] for dtype in types.values())
    )
    return spark.createDataFrame(pa.table(dict(zip(types, columns))), schema)


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        append_part_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def append_part_file(data_dir, name, rows):
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def collect_tuples(df, *columns):
    """Collect a DataFrame as plain tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(rows):
    """Count rows for order-independent comparison, rounding floats to nine decimal places."""
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(df, query, data_dir):
    expected = connect_duckdb(data_dir).sql(build_reference_sql(query))
    assert df.columns == expected.columns
    actual_rows = to_multiset(collect_tuples(df))
    expected_rows = to_multiset(expected.fetchall())
    extra = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert not extra and not missing, f"surplus {extra}\nmissing {missing}"


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def find_shuffled_scans(df):
    """Return the paths of file scans that are shuffled or broadcast before being joined.

    Broadcast joins do not count as joins here because they do not repartition the streamed side.
    """

    def walk(node, under_exchange):
        name = node.getClass().getSimpleName()
        if name == "FileSourceScanExec" and under_exchange:
            yield node.relation().location().rootPaths().mkString(" ")
        if name == "AdaptiveSparkPlanExec":
            children = [node.executedPlan()]
        elif name.endswith("QueryStageExec"):
            children = [node.plan()]
        else:
            children = map(node.children().apply, range(node.children().size()))
        under_exchange = name.endswith("ExchangeExec") or (
            under_exchange and name != "SortMergeJoinExec"
        )
        for child in children:
            yield from walk(child, under_exchange)

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan(), False))


def snapshot_data_files(root_dir):
    """Map each non-hidden file under ``root_dir`` to its contents and modification time."""
    return {
        str(path.relative_to(root_dir)): (path.read_bytes(), path.stat().st_mtime_ns)
        for path in Path(root_dir).rglob("*")
        if path.is_file() and not path.name.startswith(".")
    }


def read_field_per_feed(root_dir, tag):
    """Return the sorted values of ``tag`` per feed in ``root_dir``, using a standard XML parser."""
    return {
        feed_dir.name: sorted(
            field.text
            for content, _ in snapshot_data_files(feed_dir).values()
            for field in ElementTree.fromstring(content).iter(tag)
        )
        for feed_dir in Path(root_dir).iterdir()
    }
