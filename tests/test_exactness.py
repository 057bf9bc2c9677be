"""Results that must not depend on size, session time zone or earlier failures."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from candela.functions.timeconv import timestamp_to_epoch_ms
from candela.operators.aggregates import exact_mean
from candela.plans import load
from candela.plans.warehouse import Warehouse, new_work_folder


def test_mean_is_exact_at_every_size(spark):
    cases = [("1.00500000", 1, "1.01"), ("-1.00500000", 1, "-1.01"), ("10.00000000", 3, "3.33"), ("20.00000000", 3, "6.67"),
             ("120000000000000000000.01499999", 3, "40000000000000000000.00"), ("120000000000000000000.01500000", 3, "40000000000000000000.01"),
             ("-0.00499999", 1, "0.00"), ("0.00000000", 5, "0.00"), (None, 2, None)]
    rows = [(None if t is None else D(t), n, None if m is None else D(m)) for t, n, m in cases]
    table = spark.createDataFrame(rows, "total decimal(38,8), n long, mean decimal(38,2)")
    for row in table.withColumn("found", exact_mean(F.col("total"), F.col("n"), 2)).collect():
        assert row.found == row.mean, row


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_epoch_times_ignore_clock_changes(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        hours = spark.sql("select explode(array('2025-03-09 01:59:59.999', '2025-03-09 02:00:00', '2025-03-09 03:00:00', '2025-11-02 01:30:00')) t")
        found = [r[0] for r in hours.select(timestamp_to_epoch_ms(F.col("t").cast("timestamp_ntz"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == [1741485599999, 1741485600000, 1741489200000, 1762047000000]


def test_a_failed_attempt_followed_by_a_good_one(spark):
    wh = Warehouse(spark, new_work_folder(spark, "retry"))
    wh.setup()
    when = dt.datetime(2026, 1, 1)
    for minute, status in ((0, "failed"), (5, "success")):
        load.record_event(wh, 7, "start", "running", when + dt.timedelta(minutes=minute))
        load.record_event(wh, 7, "finish", status, when + dt.timedelta(minutes=minute + 1), (minute, 0, 0, 0))
    [row] = load.refresh_ledger(wh).collect()
    assert (row.status, row.raw_inserted_rows) == ("success", 5)


def test_a_rewrite_that_fails_leaves_the_table(spark):
    wh = Warehouse(spark, new_work_folder(spark, "rewrite"))
    wh.setup()
    rows = spark.createDataFrame([("A", "1h", dt.datetime(2026, 1, 1))], "symbol string, interval string, last_open_time timestamp_ntz")
    wh.overwrite("series_cursors", rows)
    with pytest.raises(Exception, match="stopped"):
        wh.overwrite("series_cursors", rows.withColumn("symbol", F.raise_error(F.lit("stopped"))))
    assert wh.read("series_cursors").count() == 1


def test_rebuild_of_an_empty_warehouse(spark):
    wh = Warehouse(spark, new_work_folder(spark, "empty"))
    wh.setup()
    assert load.rebuild(wh) == (0, 0, 0)
