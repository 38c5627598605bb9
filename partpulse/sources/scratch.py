"""Intermediate results, written to shared storage so that they survive executor loss.

Each result gets its own directory, which is deleted when the enclosing ``scratch_scope`` exits or,
outside a scope, when the application exits.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from partpulse.sources.files import HadoopFileSystem

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without one."""
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Scope intermediate results to a block, such as one micro-batch, and delete them on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    with HadoopFileSystem(spark, checkpoint_dir).draft_folder(
        checkpoint_dir
    ) as scratch_dir:
        token = _scoped_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that is cleaned up when the scope or application exits."""
    scratch_dir = _scoped_scratch_dir.get()
    if scratch_dir is None:
        checkpoint_dir = get_checkpoint_dir(spark)
        scratch_dir = HadoopFileSystem(spark, checkpoint_dir).folder_until_exit(
            checkpoint_dir
        )
    return f"{scratch_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, computing it once and truncating its lineage.

    Unlike a cache or an RDD checkpoint, Parquet supports column pruning and predicate pushdown for
    each reader, and gives the planner accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and compute one aggregate of small, bounded size in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("metric")))
    return materialized_df, observation.get["metric"]
