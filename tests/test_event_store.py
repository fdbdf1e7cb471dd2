"""Event losses kept by file follow every change of the files. All losses are made up for the test."""

import os
import tempfile

from pyspark.sql import functions as F

from perilscope.plans.loss_reports import portfolio_summary
from perilscope.sources import read_losses
from perilscope.sources.event_store import refresh_events
from tests.helpers import assert_same_rows
from tests.test_exact_sums import losses


def put(df, path):
    new = tempfile.mkdtemp(prefix="run-")
    df.coalesce(1).write.parquet(f"{new}/rows")
    [part] = [f for f in os.listdir(f"{new}/rows") if f.endswith(".parquet")]
    os.replace(f"{new}/rows/{part}", path)


def test_only_new_and_replaced_files_are_read(spark, scratch_dir):
    rows, folder, store = losses(spark), f"{scratch_dir}/losses", f"{scratch_dir}/store"
    os.mkdir(folder)
    names = [f"{folder}/{name}.parquet" for name in ("a b", "c%20d", "e", "f")]
    for i, name in enumerate(names[:3]):
        put(rows.where(F.col("EventId") % 4 <= i), name)

    def refreshed():
        found = refresh_events(spark, folder, store)
        assert_same_rows(portfolio_summary(found.events).collect(), portfolio_summary(read_losses(spark, folder)).collect())
        return found.files_read

    assert refreshed() == 3
    assert refreshed() == 0
    put(rows.where("EventId = 7").withColumn("Loss", F.col("Loss") * 3), names[0])
    put(rows.limit(0), names[3])
    os.remove(names[1])
    assert refreshed() == 2
    os.remove(names[0])
    assert refreshed() == 0
    for name in (names[2], names[3]):
        os.remove(name)
    assert refresh_events(spark, folder, store).events.count() == 0
