"""A saved event table serves later reports without a shuffle."""

import uuid

from perilscope.operators.events import event_losses, period_losses
from perilscope.plans.loss_reports import portfolio_summary
from perilscope.sources.sinks import save_event_table
from tests.helpers import assert_same_rows
from tests.test_exact_sums import losses


def test_reports_on_the_saved_table_do_not_shuffle_events(spark, scratch_dir):
    rows, name = losses(spark), f"events_{uuid.uuid4().hex}"
    saved = save_event_table(rows, name, f"{scratch_dir}/events", 4)
    try:
        for by in ([], ["LobName"]):
            periods = period_losses(event_losses(saved, by), by)
            assert "Exchange" not in periods._jdf.queryExecution().executedPlan().toString()
            assert_same_rows(periods.collect(), period_losses(event_losses(rows, by), by).collect())
        assert_same_rows(portfolio_summary(saved).collect(), portfolio_summary(rows).collect())
    finally:
        spark.sql(f"drop table {name}")
