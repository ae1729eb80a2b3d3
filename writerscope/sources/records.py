"""Bulk ingestion of scoring records from delimited text or JSON lines.

Cells are trimmed, blank lines skipped and empty cells read as missing.  A
text column whose every present value reads as a number becomes a double
column, unless a value has leading zeros, as ids do; the decision comes from one aggregate over the file (one count per
column), so it scales with the data rather than with the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def read_records(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read records from ``path`` (``csv`` with a header, or ``json``
    lines) with trimmed text, missing empties and numeric columns coerced."""
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("inferSchema", False)
               .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True).csv(path))
    elif fmt == "json":
        raw = spark.read.option("primitivesAsString", True).json(path)
    else:
        raise ValueError(f"unknown record format {fmt!r}")
    text = [f.name for f in raw.schema.fields if isinstance(f.dataType, StringType)]
    cleaned = raw.withColumns({c: F.nullif(F.trim(F.col(f"`{c}`")), F.lit("")) for c in text})
    if not text:
        return cleaned
    # Per text column: present values that do not read as numbers, or would lose digits.
    bad = cleaned.agg(*[F.count_if(F.col(f"`{c}`").isNotNull() & (
        F.col(f"`{c}`").try_cast("double").isNull() | F.col(f"`{c}`").rlike("^[+-]?0[0-9]")))
                        .alias(c) for c in text]).collect()[0]
    numeric = [c for c in text if bad[c] == 0]
    return cleaned.withColumns({c: F.col(f"`{c}`").try_cast("double") for c in numeric})
