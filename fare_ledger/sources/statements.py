"""Run user-supplied parameterized SQL against the tables."""

import re
import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr


def run_statement(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, object],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Run a query with ``:name`` parameter markers, exposing ``tables`` by name.

    Parameters are bound as typed values, never interpolated into the query. A ``datetime`` is bound
    as ``TIMESTAMP_NTZ``. An unbound marker raises ``AnalysisException``. Existing session views are
    unaffected.
    """
    statement = re.sub(r";(?:\s|;|--[^\n'\"]*)*+\Z", "", statement)
    views = {name: f"{name}_{uuid.uuid4().hex}" for name in tables}
    ctes = ", ".join(f"{name} AS (TABLE {view})" for name, view in views.items())
    sql_args = {
        name: expr(f"TIMESTAMP_NTZ '{value}'") if isinstance(value, datetime) else value
        for name, value in parameters.items()
    }
    try:
        for name, view in views.items():
            tables[name].createTempView(view)
        return spark.sql(f"WITH {ctes} ({statement}\n)", args=sql_args)
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
