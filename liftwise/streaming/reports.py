"""The fleet reports as maintained streaming tables.

Each function returns a ``MaintainedTable``. But for the compaction counts, which add up over slices
of time, its per-batch computation is the batch report itself. So after all readings have arrived the maintained table
equals the batch report over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftwise.operators import anomalies, carrying, health, safety
from liftwise.streaming.maintained import MaintainedTable
from liftwise.streaming.slices import CompactionCounts


def _load_anomalies(history: DataFrame) -> DataFrame:
    report = anomalies.load_anomalies(health.load_anomaly_metrics(history))
    return report.select("machine", "total_hours", "duty_cycle", "toggles_per_hour",
                         "short_load_ratio", "fast_flips_per_hour", "anomaly_reasons")


def _safety_alerts(history: DataFrame) -> DataFrame:
    return safety.safety_alerts(safety.safety_summary(history, on_empty="skip"))


def _carrying(history: DataFrame) -> DataFrame:
    return carrying.add_carrying(history).select("machine", "seq", "ts_ms", "carrying")


def load_anomalies_table(root: str) -> MaintainedTable:
    """Load-sensor metrics and anomaly reasons per machine, kept current."""
    return MaintainedTable(root, _load_anomalies, columns=["machine", "seq", "ts_ms", "load", "speed"])


def safety_alerts_table(root: str) -> MaintainedTable:
    """Safety metrics and alerts per machine, kept current."""
    return MaintainedTable(root, _safety_alerts, columns=["machine", "seq", "ts_ms", "height", "speed"])


def compaction_stats_table(root: str) -> MaintainedTable:
    """Off-duty compaction counts per machine, kept current."""
    return CompactionCounts(root)


def carrying_table(root: str) -> MaintainedTable:
    """The carrying flag of every reading; a late reading relabels its machine's rows."""
    return MaintainedTable(root, _carrying, columns=["machine", "seq", "ts_ms", "height", "load", "on_duty", "speed"])
