"""Delimited text deliveries, read so that every line is accounted for.

A line either becomes a row of declared types or keeps its text and the reason why it does not. Lines without any
character hold no record and are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perilscope.sources.common import MissingColumnsError

#: Column with the text of a line that did not become a row, and column with the reason.
LINE, PROBLEM = "Line", "Problem"
PROBLEMS = ("missing_field", "surplus_field", "unreadable_value")
#: Stands for quoted empty text while a file is read, so that it does not turn into null.
_EMPTY = "\u0001"


def _fields(line: Column, sep: str) -> Column:
    """Number of fields of a line; separators between quotes do not count."""
    plain = F.regexp_replace(line, '"[^"]*+"', "")
    return F.length(plain) - F.length(F.replace(plain, F.lit(sep))) + 1


def scan_text(spark: SparkSession, path: str | Sequence[str], schema: T.StructType, sep: str = ",", header: bool = False,
              required: Sequence[str] = (), quoted_breaks: bool = True) -> DataFrame:
    """Every line of the files as a row of ``schema``, with ``Problem`` and ``Line``.

    With a ``header`` the columns go by name: the files may order them freely and hold more, which are read as text, and
    a file without a ``required`` one is rejected. Without it they go by position.

    ``Problem`` is null for a line that was read in full. Otherwise it is missing_field, surplus_field or
    unreadable_value, ``Line`` is the line as it stands in the file, and all other columns are null. An unquoted empty
    field is null, a quoted one is empty text; inner quotes are doubled.

    Quoted text may hold line breaks, so each file is read by one task; deliver large tables as several files, or
    turn ``quoted_breaks`` off for files without such text, which lets tasks share a file.
    """
    paths = [path] if isinstance(path, str) else list(path)
    options = {"sep": sep, "header": header, "quote": '"', "escape": '"', "emptyValue": _EMPTY, "multiLine": quoted_breaks}
    if header:
        names = spark.read.options(**options).csv(paths).columns
        missing = [c for c in required if c not in names]
        if missing:
            raise MissingColumnsError(f"{', '.join(paths)} lacks required column(s): {', '.join(missing)}")
        declared = {f.name: f for f in schema.fields}
        schema = T.StructType([declared.get(n, T.StructField(n, T.StringType())) for n in names])
    own = T.StructType([*schema.fields, T.StructField(LINE, T.StringType())])
    rows = spark.read.schema(own).options(**options, enforceSchema=not header, mode="PERMISSIVE", columnNameOfCorruptRecord=LINE).csv(paths)
    # Spark checks only the fields that a query names. Counting the columns in the query names all of them.
    width = F.size(F.array(*[F.col(f.name).isNull() for f in schema.fields]))
    line = F.when(width > 0, F.col(LINE))
    n = _fields(line, sep)
    problem = F.when(n < width, PROBLEMS[0]).when(n > width, PROBLEMS[1]).otherwise(PROBLEMS[2])

    def value(f: T.StructField) -> Column:
        own = F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        return F.when(line.isNull(), own).alias(f.name)

    return rows.select(*[value(f) for f in schema.fields], F.when(line.isNotNull(), problem).alias(PROBLEM), line.alias(LINE))
