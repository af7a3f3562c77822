"""Running Python code over the texts of a table, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_texts(docs: DataFrame, compute: Callable[[list[bytes | None]], dict], columns: str,
               keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` and new ones that ``compute`` derives from whole texts.

    ``compute`` takes a list of UTF-8 texts (None for null) and returns a list for each name
    in the DDL string ``columns``. A new column replaces a kept one of the same name.
    """
    kept = [name for name in keep if name not in StructType.fromDDL(columns).names]
    rows = docs.select(F.col(text).cast("string").cast("binary").alias("text"),
                       F.struct(F.lit(0).alias("_"), *(F.col(f"`{name}`") for name in kept)).alias("kept"))
    out = StructType([rows.schema["kept"], *StructType.fromDDL(columns)])
    new = to_arrow_schema(StructType.fromDDL(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch.column("text").to_pylist())
            arrays = [pa.array(made[field.name], field.type) for field in new]
            yield pa.RecordBatch.from_arrays([batch.column("kept"), *arrays], names=["kept", *new.names])

    return rows.mapInArrow(run, out).select(*(F.col(f"kept.`{name}`") for name in kept), *new.names)
