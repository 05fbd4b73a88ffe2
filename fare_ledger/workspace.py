"""Intermediate storage in the cluster's shared checkpoint directory.

Results that a job reuses are written there instead of being cached, so they survive executor loss.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="fare-ledger-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{_temporary_root.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write the DataFrame to a new Parquet table and read it back, truncating its lineage.

    The table goes in the shared directory by default. If given, ``path`` must not already exist.
    """
    spark = df.sparkSession
    path = path or new_temp_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def materialize_with_count(df: DataFrame, count_expr: Column) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return ``count_expr`` as observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, count_expr.alias("count")))
    return materialized_df, observation.get["count"]


class Scratch:
    """Context manager that stores temporary tables in a new directory and deletes it on exit.

    Results needed after the block must be written elsewhere, for example with :func:`materialize`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_temp_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def new_path(self) -> str:
        """Return a unique path in this scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, df: DataFrame, path: str | None = None) -> DataFrame:
        """Like :func:`materialize`, but let Spark clean up upstream shuffle files immediately.

        To read several tables as one, give them paths under the same :meth:`new_path`.
        """
        path = path or self.new_path()
        view_name = f"scratch_{uuid.uuid4().hex}"
        global_temp_db = self._spark.conf.get("spark.sql.globalTempDatabase")
        df.createGlobalTempView(view_name)
        try:
            self._releasing_session.table(
                f"{global_temp_db}.{view_name}"
            ).write.parquet(path)
        finally:
            self._spark.catalog.dropGlobalTempView(view_name)
        return self._spark.read.schema(df.schema).parquet(escape_glob(path))

    @cached_property
    def _releasing_session(self) -> SparkSession:
        """A cloned session with shuffle cleanup enabled, so other queries are unaffected."""
        session = self._spark.newSession()
        for name, value in self._spark.conf.getAll.items():
            if session.conf.isModifiable(name) or not name.startswith("spark."):
                session.conf.set(name, value)
        session.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return session


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the ``with`` block when it exits.

    Results needed after the block must be written to a path chosen before entering it.
    """
    with Scratch(spark) as scratch:
        token = _temporary_root.set(scratch.new_path())
        try:
            yield
        finally:
            _temporary_root.reset(token)
