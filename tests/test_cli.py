"""The command-line entry point runs a report and a load."""

import tempfile

from candela.__main__ import main
from candela.plans.warehouse import Warehouse
from tests.conftest import data_dir


def test_report_command_writes_parquet(spark):
    out = tempfile.mkdtemp(prefix="candela-cli-") + "/summary"
    assert main(["report", "symbol_summary", "--tables", data_dir("sf0.001"), "--out", out], spark) == 0
    assert spark.read.parquet(out).count() > 0


def test_load_command_loads_and_records_the_run(spark):
    warehouse = tempfile.mkdtemp(prefix="candela-cli-wh-")
    landing = f"{data_dir('sf0.001')}/kline_responses.parquet"
    code = main(["load", "--warehouse", warehouse, "--landing", landing, "--run-id", "1"], spark)
    run = Warehouse(spark, warehouse).read("pipeline_runs").first()
    # Exit code 2 means a failed quality gate, recorded in the ledger after the writes.
    assert (code, run["status"]) in {(0, "success"), (2, "failed")}
    assert run["raw_inserted_rows"] > 0
    assert spark.read.parquet(f"{warehouse}/raw_klines").count() == run["raw_inserted_rows"]
