"""Shared reader helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: Column of text deliveries that names the values of a row that did not parse.
MALFORMED = "MalformedColumns"


class MissingColumnsError(ValueError):
    """An input lacks columns the job needs."""


def require_columns(df: DataFrame, required: Iterable[str], what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required column(s): {', '.join(missing)}")


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read a Parquet file or a folder of ``*.parquet`` files (or another format).

    Only ``*.parquet`` leaf files are read, so notes, checksums or exports
    left in a delivery folder are ignored.
    """
    reader = spark.read.options(**options)
    if fmt == "parquet":
        return reader.option("pathGlobFilter", "*.parquet").parquet(path)
    return reader.format(fmt).load(path)


def conform(df: DataFrame, schema: T.StructType, keep_extra: bool = False, lenient: bool = False) -> DataFrame:
    """Cast each declared column to its declared type (ids stored as decimals become bigint).

    ``lenient`` uses ``try_cast``: a value that does not parse (in a text
    delivery) becomes null instead of failing the job, and the column
    ``MalformedColumns`` lists the names of such values (null if there are none).
    """
    from pyspark.sql import functions as F

    cols = [(F.col(f.name).try_cast(f.dataType) if lenient else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in schema.fields if f.name in df.columns]
    if keep_extra:
        declared = {f.name for f in schema.fields}
        cols += [F.col(c) for c in df.columns if c not in declared]
    if lenient:
        lost = [F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit(f.name))
                for f in schema.fields if f.name in df.columns]
        cols.append(F.nullif(F.concat_ws(",", *lost), F.lit("")).alias(MALFORMED))
    return df.select(*cols)
