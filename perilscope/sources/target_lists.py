"""Loads into a list of targets that take effect in all of them or in none.

Every load first writes its shards beside the rows that the targets hold. One record in a folder that all targets share
then names the load, and from then on readers take its rows in every target at once. A load that fails leaves no record.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.sources.releases import Releases, file_system, rename
from perilscope.sources.sinks import RejectedRowsError, TargetCountError, shard_count


@dataclass(frozen=True)
class Target:
    """A folder that holds tables, and for each table the conditions that its rows must meet there."""

    folder: str
    accepts: Mapping[str, Column] = field(default_factory=dict)


def _guarded(rows: DataFrame, table: str, targets: Sequence[Target], not_null: Sequence[str]) -> DataFrame:
    """``rows``, which fail while they are written if their target does not take them."""
    whole = F.lit(True)
    for c in not_null:
        whole = whole & F.col(c).isNotNull()
    for i, target in enumerate(targets):
        if table in target.accepts:
            whole = whole & ((F.col("Shard") != i) | F.coalesce(target.accepts[table], F.lit(False)))
    refusal = F.raise_error(F.concat(F.lit(f"rejected row of {table} in target "), F.col("Shard").cast("string")))
    return rows.withColumn("Shard", F.when(whole, F.col("Shard")).otherwise(refusal.cast("int")))


def load_all_or_none(tables: Mapping[str, tuple[DataFrame, Sequence[str]]], targets: Sequence[Target], journal: str) -> None:
    """Replace the rows of shard ``i`` of every table in ``targets[i]``, in all targets or in none.

    ``tables`` gives the rows of each table with their ``Shard``, and its columns that take no null. Targets without a
    shard keep their rows. Fewer targets than shards fail before anything is written; a row that its target does not take
    fails the load. All targets lie in one file system; ``journal`` is a folder that their loads and readers share.
    """
    spark = next(iter(tables.values()))[0].sparkSession
    shards = {table: shard_count(rows) for table, (rows, _) in tables.items()}
    if max(shards.values()) > len(targets):
        raise TargetCountError(f"{max(shards.values())} shards but only {len(targets)} targets")
    load = uuid.uuid4().hex
    drafts = f"{journal}/drafts/{load}"
    try:
        for table, (rows, not_null) in tables.items():
            _guarded(rows, table, targets, not_null).write.partitionBy("Shard").parquet(f"{drafts}/{table}")
        for table, n in shards.items():
            for i in range(n):
                rename(spark, f"{drafts}/{table}/Shard={i}", f"{targets[i].folder}/{table}/{load}")
    except Exception as error:
        if "rejected row of" in str(error):
            raise RejectedRowsError(str(error).split("\n")[0]) from error
        raise
    finally:
        fs, path = file_system(spark, drafts)
        fs.delete(path, True)
    loaded = {table: [t.folder for t in targets[:n]] for table, n in shards.items()}
    Releases(spark, f"{journal}/loads").add(json.dumps({"load": load, "targets": loaded}))


def _last_loads(spark: SparkSession, targets: Sequence[Target], table: str, journal: str) -> dict[str, list[str]]:
    """For each load that holds in one of ``targets``, the folders of the targets whose rows it gave."""
    left, found = {target.folder for target in targets}, {}
    for line in Releases(spark, f"{journal}/loads").newest_first():
        record = json.loads(line)
        if own := left.intersection(record["targets"].get(table, ())):
            found[record["load"]] = sorted(own)
            left -= own
        if not left:
            return found
    if left:
        raise FileNotFoundError(f"nothing has been loaded into {table} of {min(left)}")
    return found


def read_target(spark: SparkSession, target: Target, table: str, journal: str) -> DataFrame:
    """The rows of a table in one target, from the last load that took effect there."""
    [load] = _last_loads(spark, [target], table, journal)
    return spark.read.parquet(f"{target.folder}/{table}/{load}")


def read_targets(spark: SparkSession, targets: Sequence[Target], table: str, journal: str) -> DataFrame:
    """The rows that :func:`read_target` gives for each of ``targets``, with the place of their ``Target`` in the list.

    All targets that hold the same load are read together, so a long list adds files but no jobs.
    """
    places, parts = {target.folder: i for i, target in enumerate(targets)}, []
    for load, folders in _last_loads(spark, targets, table, journal).items():
        paths = [f"{folder}/{table}/{load}" for folder in folders]
        # Files name their folder in full, as the file system does; without a host, it may begin with one slash or with three.
        named = [(fs.makeQualified(path).toUri().toString().replace(":///", ":/", 1), places[folder]) for folder, (fs, path) in zip(folders, (file_system(spark, p) for p in paths))]
        known = F.broadcast(spark.createDataFrame(named, "_folder string, Target int"))
        rows = spark.read.parquet(*paths)
        rows = rows.select("*", F.regexp_extract(F.replace("_metadata.file_path", F.lit(":///"), F.lit(":/")), "^(.*)/", 1).alias("_folder")).join(known, "_folder", "left")
        unknown = F.raise_error(F.concat(F.lit("no target has the folder "), F.col("_folder"))).cast("int")
        parts.append(rows.withColumn("Target", F.coalesce("Target", unknown)).drop("_folder"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
