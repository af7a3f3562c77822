"""Stage bookkeeping shared by the jobs."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadpulse.session import ensure_utc, input_state, output_root
from roadpulse.sources.tables import raw

_written: dict[tuple, str] = {}


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Output folder for one input folder: ``<output root>/<name>-<hash of path>``."""
    norm = data_dir.rstrip("/")
    tag = hashlib.sha1(norm.encode()).hexdigest()[:8]
    base = os.path.basename(norm) or "data"
    return f"{output_root(spark)}/{base}-{tag}"


def table_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{dataset_root(spark, data_dir)}/{name}"


def stage(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame],
          partition_by: list[str] | None = None, version: str = "") -> DataFrame:
    """Write the step ``name`` to a folder of its own and read it back.

    Steps that several jobs share run once per session as long as the input folder is unchanged; once rows
    land, or ``version`` (of a saved model, say) differs, the step is built anew. No folder is ever
    written twice, so other sessions and earlier results keep the files they read.
    """
    ensure_utc(spark)
    key = (spark.sparkContext.applicationId, output_root(spark), data_dir.rstrip("/"), input_state(spark, data_dir), name, version)
    if key not in _written:
        path = f"{table_dir(spark, data_dir, 'steps')}/{name}-{uuid.uuid4().hex}"
        writer = build().write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        _written[key] = path
    return spark.read.parquet(_written[key])


def forget_stages() -> None:
    """Drop the record of written stages (the next job rebuilds them)."""
    _written.clear()


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return raw(spark, data_dir, name)
