"""perilscope: catastrophe-loss analytics on Spark.

Turns location-level simulated losses into exceedance-probability tables,
average annual loss, period loss tables and reconciliation reports, and
reshapes exposure files into load-ready coverage tables. Every function is a
DataFrame-to-DataFrame transformation; reading and writing happen at the edges
(``perilscope.sources``) so Catalyst can prune and push down across the plan.
"""

from perilscope.settings import ReportSettings

__all__ = ["ReportSettings"]
__version__ = "0.1.0"
