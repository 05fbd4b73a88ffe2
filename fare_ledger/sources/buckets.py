"""Hash-bucketed key tables. Joins shuffle only the other side, never the bucketed keys.

Spark tracks bucketing metadata only for catalog tables. Each folder is registered as an external
table just long enough to write or open it, so no persistent metastore is needed.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fare_ledger.sources.filesystem import Folder
from fare_ledger.workspace import escape_glob

BYTES_PER_BUCKET = 128 * 2**20
MIN_BUCKETS = 4

# Estimated memory per key value in the task that deduplicates and sorts a bucket.
_BYTES_PER_VALUE = 100


def estimate_bucket_count(keys: DataFrame) -> int:
    """Estimate the number of buckets needed for each bucket to fit in one task.

    Uses the row count, since compressed file size is a poor predictor of memory usage.
    """
    estimated_bytes = keys.count() * len(keys.columns) * _BYTES_PER_VALUE
    max_buckets = int(
        keys.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    return min(max(ceil(estimated_bytes / BYTES_PER_BUCKET), MIN_BUCKETS), max_buckets)


def write_buckets(keys: DataFrame, folder: str, buckets: int) -> None:
    """Write distinct rows to a new folder, bucketed by all columns, one sorted file per bucket."""
    columns = keys.columns
    writer = keys.repartition(buckets, *columns).distinct().write.format("parquet")
    # Spark opens the table after writing it, so stop it from treating the path as a glob.
    writer = writer.options(
        path=Folder(keys.sparkSession, folder).uri, __globPaths__=False
    )
    with _temp_table_name(keys.sparkSession) as table_name:
        writer.bucketBy(buckets, *columns).sortBy(*columns).saveAsTable(table_name)


def read_buckets(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    schema: StructType,
    buckets: int,
) -> DataFrame:
    """Read identically bucketed folders under ``root`` in a single bucketed scan."""
    bucket_spec = f"CLUSTERED BY ({', '.join(schema.names)}) INTO {buckets} BUCKETS"
    path_glob = f"{escape_glob(Folder(spark, root).uri)}/{{{','.join(folders)}}}"
    with _temp_table_name(spark) as table_name:
        ddl = f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION :path"
        spark.sql(ddl, args={"path": path_glob})
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
