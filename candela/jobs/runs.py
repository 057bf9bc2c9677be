"""Run-ledger reports over the run event log."""

from pyspark.sql import DataFrame, SparkSession

from candela.operators import runs
from candela.plans.load import refresh_ledger
from candela.plans.warehouse import Warehouse, new_work_folder
from candela.sources.tables import read_run_events


def run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the run events into the ``pipeline_runs`` ledger table and return it.

    One row per started run with its latest outcome.  The events are copied
    once per event id into a fresh warehouse, and the ledger is written there.
    """
    wh = Warehouse(spark, new_work_folder(spark, "ledger"))
    wh.setup()
    wh.append("run_events", runs.distinct_events(read_run_events(spark, tables_dir)))
    return refresh_ledger(wh)


def stale_running_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs without a finish that started over two hours before the latest event."""
    return runs.stale_running_runs(read_run_events(spark, tables_dir))


def orphan_finish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish events of runs that never started."""
    return runs.orphan_finish_events(read_run_events(spark, tables_dir))


def run_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per start date: runs, outcomes and mean duration."""
    return runs.run_health_daily(read_run_events(spark, tables_dir))


def run_duration_outliers(spark: SparkSession, tables_dir: str, multiple: float = 3.0) -> DataFrame:
    """Runs that took much longer than the runs before them on the same day."""
    return runs.run_duration_outliers(read_run_events(spark, tables_dir), multiple)
