"""Reading texts on Spark and walking through them inside Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from writerscope.functions.shipping import ship_with_tasks

#: Python tasks work through a batch in slices of about this many characters.
SLICE_CHARS = 1 << 20

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def keyed_texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Two columns, ``doc_id`` and ``text``, whatever else ``df`` holds; NULL texts count as empty."""
    return df.select(F.col(id_col).cast("long").alias("doc_id"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Each batch of a ``text`` column in slices of bounded size, with the slice's texts as strings."""
    for batch in batches:
        lengths = [n or 0 for n in pc.binary_length(batch.column("text")).to_pylist()]
        start = size = 0
        for i, n in enumerate(lengths):
            if i > start and size + n > SLICE_CHARS:
                part = batch.slice(start, i - start)
                yield part, part.column("text").to_pylist()
                start, size = i, 0
            size += n
        if len(lengths) > start:
            part = batch.slice(start)
            yield part, part.column("text").to_pylist()


def packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Binary values that hold consecutive items of ``values``, beginning at ``starts``."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


ship_with_tasks(__name__)
