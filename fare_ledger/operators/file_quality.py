"""Validate and profile raw archived files before their contents are used."""

from collections import Counter
from collections.abc import Iterable, Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from fare_ledger.functions.amounts import total
from fare_ledger.operators.records import (
    validate_records,
    raise_on_first_error,
    is_operation,
)
from fare_ledger.operators.shredding import FILE_ERRORS
from fare_ledger.session import register_pickle_by_value
from fare_ledger.workspace import materialize

register_pickle_by_value(__name__)


def validate_files(files: DataFrame, strict: bool = False) -> DataFrame:
    """Return a validation ``status`` and control totals for each file.

    A readable file gets ``no_records``, ``bad_records`` or ``ok``; any other file keeps its file
    status. With ``strict``, a zero-length or malformed file or one with bad records raises
    :class:`~fare_ledger.operators.records.FeedError`, naming the file.
    """
    value_date = when(is_operation(), col("value_date"))
    status_expr = """
        CASE WHEN status != 'readable' THEN status
             WHEN records = 0 THEN 'no_records'
             WHEN bad_records > 0 THEN 'bad_records'
             ELSE 'ok' END
    """
    results = (
        validate_records(files)
        .groupBy("file_name", col("file_status").alias("status"))
        .agg(
            F.count("position").alias("records"),
            expr("count(position, reason)").alias("bad_records"),
            total(when(is_operation(), col("credit_value"))).alias("total"),
            F.min(value_date).alias("first_value_date"),
            F.max(value_date).alias("last_value_date"),
        )
        .withColumn("status", expr(status_expr))
    )
    if strict:
        results = materialize(results)
        invalid_files = results.filter(col("status").isin(*FILE_ERRORS, "bad_records"))
        raise_on_first_error(invalid_files.withColumnRenamed("status", "reason"))
    return results


def profile_element_paths(files: DataFrame) -> DataFrame:
    """Profile every element path in well-formed files to reveal drift that a fixed schema hides.

    Spark's XML functions need the schema up front, so this traversal runs in Python. It aggregates
    each document to one row per path before the shuffle.
    """
    counts_schema = (
        "path string, occurrences bigint, empty bigint, received_at timestamp_ntz"
    )
    return (
        files.select("xml_text", "received_at")
        .mapInArrow(_count_paths, counts_schema)
        .groupBy("path")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("empty").alias("empty_occurrences"),
            F.count("*").alias("files"),
            F.min("received_at").alias("first_received_at"),
        )
    )


def _count_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (*counts, index)
            for index, text in enumerate(batch["xml_text"])
            for counts in _count_document_paths(text.as_py() or "")
        ]
        if rows:
            *counts, indices = map(pa.array, zip(*rows))
            columns = [*counts, batch["received_at"].take(indices)]
            yield pa.record_batch(
                columns, names=["path", "occurrences", "empty", "received_at"]
            )


def _count_document_paths(xml_text: str) -> list[tuple[str, int, int]]:
    """Return (path, element count, empty element count) tuples, or ``[]`` for malformed XML."""
    path_counts, empty_counts, path_stack = Counter(), Counter(), []
    has_content = False

    def handle_start(name: str, _attributes: dict) -> None:
        nonlocal has_content
        path_stack.append(f"{path_stack[-1]}/{name}" if path_stack else name)
        has_content = False

    def handle_text(characters: str) -> None:
        nonlocal has_content
        has_content = has_content or bool(characters)

    def handle_end(_name: str) -> None:
        nonlocal has_content
        path = path_stack.pop()
        path_counts[path] += 1
        if not has_content:
            empty_counts[path] += 1
        has_content = True

    def reject_doctype(*_declaration: object) -> None:
        raise expat.ExpatError("a feed has no document type declaration")

    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = handle_start, handle_end
    parser.CharacterDataHandler, parser.StartDoctypeDeclHandler = (
        handle_text,
        reject_doctype,
    )
    try:
        parser.Parse(xml_text, True)
    except expat.ExpatError:
        return []
    return [(path, count, empty_counts[path]) for path, count in path_counts.items()]
