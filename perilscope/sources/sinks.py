"""Writers: report slices, shard loads and reusable tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.operators.events import event_losses


class TargetCountError(ValueError):
    """Fewer load targets than shards."""


class RejectedRowsError(ValueError):
    """Rows the target would reject (a null in a column that does not accept nulls)."""


def check_not_null(rows: DataFrame, columns: Sequence[str]) -> None:
    """Fail before loading when any row has a null in a column the target declares NOT NULL.

    One aggregation counts the nulls of every such column; the error names
    each offending column with its count.
    """
    columns = [c for c in columns if c in rows.columns]
    if not columns:
        return
    counts = rows.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns]).first()
    bad = {c: counts[c] for c in columns if counts[c]}
    if bad:
        detail = ", ".join(f"{c}: {n} rows" for c, n in bad.items())
        raise RejectedRowsError(f"the target rejects nulls in {detail}")


def shard_count(rows: DataFrame) -> int:
    """Number of shards (one scalar aggregate)."""
    n = rows.agg(F.max("Shard")).first()[0]
    return 0 if n is None else int(n) + 1


def load_shards_parquet(rows: DataFrame, root: str, not_null: Sequence[str] = (), targets: int | None = None) -> None:
    """Replace-load every shard into its own folder ``root/Shard=i`` in one partitioned write.

    Overwrite mode deletes the earlier rows of every target before loading.
    Rows with a null in a ``not_null`` column, and more shards than ``targets``, fail the load before anything is written.
    """
    if targets is not None and shard_count(rows) > targets:
        raise TargetCountError(f"{shard_count(rows)} shards but only {targets} targets")
    check_not_null(rows, not_null)
    rows.write.mode("overwrite").partitionBy("Shard").parquet(root)


def load_shards_jdbc(rows: DataFrame, table: str, urls: Sequence[str], properties: dict | None = None,
                     batch_size: int = 10000, not_null: Sequence[str] = ()) -> None:
    """Replace-load shard ``i`` into ``table`` of database ``urls[i]``.

    Each target is truncated and overwritten by Spark's JDBC writer with
    batched inserts from the executors; a rejected row fails the write. Too
    few targets for the shards is an error raised before anything is written.
    A multi-partition JDBC write is not atomic, and ``TRUNCATE`` may be refused
    on a table that foreign keys reference.
    """
    n = shard_count(rows)
    if n > len(urls):
        raise TargetCountError(f"{n} shards but only {len(urls)} targets")
    check_not_null(rows, not_null)
    props = dict(properties or {})
    for i in range(n):
        part = rows.where(F.col("Shard") == i).drop("Shard")
        (part.write.mode("overwrite").option("truncate", True).option("batchsize", batch_size)
         .jdbc(urls[i], table, properties=props))


def check_targets(rows: DataFrame, targets: Sequence[str]) -> int:
    """Fail when there are fewer targets than shards; return the shard count."""
    n = shard_count(rows)
    if n > len(targets):
        raise TargetCountError(f"{n} shards but only {len(targets)} targets")
    return n


def load_shards_to_folders(rows: DataFrame, targets: Sequence[str], not_null: Sequence[str] = ()) -> int:
    """Replace-load shard ``i`` into the Parquet folder ``targets[i]`` (one job per shard)."""
    n = check_targets(rows, targets)
    check_not_null(rows, not_null)
    for i in range(n):
        rows.where(F.col("Shard") == i).drop("Shard").write.mode("overwrite").parquet(targets[i])
    return n


def save_event_table(losses: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Keep the event losses by line as the catalog table ``table``, stored at ``path``, and return it.

    The table is bucketed by period, which every event, period and curve report groups by, so these read it without a
    shuffle. It can stand for the location losses in such reports. Choose ``buckets`` so that one fits into a task's
    memory; an existing table of this name is an error.
    """
    events = event_losses(losses, ["LobName"]).repartition(buckets, "PeriodId")
    events.write.bucketBy(buckets, "PeriodId").sortBy("PeriodId").option("path", path).saveAsTable(table)
    return losses.sparkSession.table(table)


def write_csv(df: DataFrame, path: str, with_index: bool = False, index_order=None) -> None:
    """CSV export with a header (curves, event tables, EP tables).

    ``with_index`` adds a 0-based ``index`` column following ``index_order``
    (the rank order of a curve, say), numbered without a single-task window.
    """
    if with_index:
        from perilscope.operators.ordering import number_rows

        df = number_rows(df, index_order or [F.lit(0)], "index").withColumn("index", F.col("index") - 1)
        df = df.select("index", *[c for c in df.columns if c != "index"])
    df.write.mode("overwrite").option("header", True).csv(path)
