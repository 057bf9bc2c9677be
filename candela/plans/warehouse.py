"""The candle warehouse: parquet tables under one root folder.

Tables and layout:

* ``raw_klines``, ``fact_price_ohlcv``, ``mart_coin_hourly``, ``mart_top_movers``
  -- candle tables keyed by (symbol, interval, open_time) and partitioned by
  ``open_date``, the UTC date of open_time.  Every open time therefore lies in
  one partition, so a load rewrites whole dates and re-ranks whole open times.
* ``kline_responses`` -- every answer that load runs got from the exchange,
  failures included, partitioned by run.
* ``run_events`` -- append-only start/finish events of load runs.
* ``pipeline_runs`` -- the run ledger folded from the events.
* ``quality_reports`` -- the latest quality report of every run, partitioned by run.
* ``quality_stats`` -- per open date, the counts the checks need, so a run
  re-counts only the dates it rewrote.
* ``stage_progress`` -- per load stage and open date, when the stage last began
  work on it.  A stage started alone learns from it which dates are behind.

Parquet has no unique or NOT NULL constraints; they are kept by the writers:
keys are checked with ``raise_error`` before a write, raw rows are only
appended for keys not yet stored, and the other candle tables are rewritten
per date from a keyed full outer join.  Rewrites use dynamic partition
overwrite, which replaces only the dates present in the written data.  It is
not atomic across dates, so one load job writes a warehouse at a time.
"""

import datetime as dt
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candela import schemas

CANDLE_TABLES = {
    "raw_klines": schemas.WAREHOUSE_RAW,
    "fact_price_ohlcv": schemas.WAREHOUSE_FACT,
    "mart_coin_hourly": schemas.WAREHOUSE_MART_HOURLY,
    "mart_top_movers": schemas.WAREHOUSE_MART_TOP_MOVERS,
}
QUALITY_REPORTS = StructType([schemas._f("run_id", schemas.LongType(), False)] + schemas.QUALITY_REPORT.fields)
QUARANTINE = StructType([
    schemas._f("response_id", schemas.LongType(), False),
    schemas._f("symbol", schemas.StringType()),
    schemas._f("interval", schemas.StringType()),
    schemas._f("fetched_at", schemas.TimestampNTZType()),
    schemas._f("http_status", schemas.IntegerType()),
    schemas._f("reason", schemas.StringType()),
])
SERIES_CURSORS = StructType([
    schemas._f("symbol", schemas.StringType(), False),
    schemas._f("interval", schemas.StringType(), False),
    schemas._f("last_open_time", schemas.TimestampNTZType()),
])
LATEST_CANDLES = StructType([
    schemas._f("symbol", schemas.StringType(), False),
    schemas._f("interval", schemas.StringType()),
    schemas._f("open_time", schemas.TimestampNTZType()),
    schemas._f("close_price", schemas.PRICE),
    schemas._f("volume", schemas.VOLUME),
])
QUALITY_STATS = StructType([
    schemas._f("open_date", schemas.DateType(), False),
    schemas._f("raw_rows", schemas.LongType()),
    schemas._f("fact_rows", schemas.LongType()),
    schemas._f("null_close", schemas.LongType()),
    schemas._f("negative_volume", schemas.LongType()),
    schemas._f("duplicate_keys", schemas.LongType()),
])
STAGE_PROGRESS = StructType([
    schemas._f("stage", schemas.StringType(), False),
    schemas._f("open_date", schemas.DateType(), False),
    schemas._f("version", schemas.LongType(), False),
])
OTHER_TABLES = {
    "kline_responses": schemas.LANDED_RESPONSES,
    "run_events": schemas.RUN_EVENTS,
    "pipeline_runs": schemas.PIPELINE_RUNS,
    "quality_reports": QUALITY_REPORTS,
    "response_quarantine": QUARANTINE,
    "series_cursors": SERIES_CURSORS,
    "latest_candles": LATEST_CANDLES,
    "quality_stats": QUALITY_STATS,
    "stage_progress": STAGE_PROGRESS,
}
ALL_TABLES = {**CANDLE_TABLES, **OTHER_TABLES}
# Small tables that are always rewritten whole, each time as a new version.
REWRITTEN = {"pipeline_runs", "series_cursors", "latest_candles", "quality_stats", "stage_progress"}
# Tables partitioned by the run that wrote them.
BY_RUN = {"kline_responses", "quality_reports"}
# How many versions of a rewritten table one job leaves, for readers that began with an older one.
KEPT_VERSIONS = 3
PARTITION = "open_date"
# Prices and volumes are wide decimals, mostly zero bytes, and answers are long texts of digits.
# This codec stores both in far less than the default one.
CODEC = "zstd"


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints under it, never to
    a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{shared_work_dir(spark)}/candela-{purpose}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _complete_versions(spark: SparkSession, path: str) -> list[str]:
    """The folders of a table's versions whose write has finished."""
    fs, hpath = _fs(spark, path)
    folders = [status.getPath().toString() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [f for f in folders if "/version-" in f and _exists(spark, f"{f}/_SUCCESS")]


def _make_folder(spark: SparkSession, path: str) -> bool:
    """Create an empty table folder; False if it exists.  Readers supply the schema."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        return False
    return bool(fs.mkdirs(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def require_keys(df: DataFrame, key=schemas.KEY) -> DataFrame:
    """Fail the write's job if any key column is NULL; otherwise pass rows through."""
    bad = F.lit(False)
    for k in key:
        bad = bad | F.col(k).isNull()
    message = F.lit("NULL in key column of a candle row: " + ", ".join(key))
    first = key[0]
    return df.withColumn(first, F.when(bad, F.raise_error(message)).otherwise(F.col(first)))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast a DataFrame to a table schema, in its column order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _by_date(df: DataFrame) -> DataFrame:
    """Group rows of one date into few write tasks, in order of their keys.

    The rebalance hint lets adaptive execution split a heavy date over several
    tasks and merge light dates, so files stay near the advisory size instead
    of one small file per date per upstream task.  A partitioned write sorts by
    date anyway; with the candles of a series side by side, files and the
    shuffles that read them compress better.
    """
    return df.hint("rebalance", PARTITION).sortWithinPartitions(PARTITION, *schemas.KEY)


def _writer(df: DataFrame, mode: str) -> DataFrameWriter:
    return df.write.mode(mode).option("compression", CODEC)


class Warehouse:
    """The tables of one warehouse root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: list[str] = []
        self._versions: dict[str, list[str]] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def setup(self) -> list[str]:
        """Create every table that is absent, as an empty folder.

        Returns the names of the tables created.
        """
        created = []
        for name in ALL_TABLES:
            if _make_folder(self.spark, self.path(name)):
                created.append(name)
        return created

    def read(self, name: str, dates: list | None = None) -> DataFrame:
        """Read a table; with ``dates`` only those ``open_date`` partitions are listed and scanned."""
        schema = ALL_TABLES[name]
        if name in BY_RUN:
            return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.names)
        if name in REWRITTEN:
            versions = _complete_versions(self.spark, self.path(name))
            return self.spark.read.schema(schema).parquet(max(versions, default=self.path(name)))
        if dates is None:
            return self.spark.read.schema(schema).parquet(self.path(name))
        present = self.stored_dates(name, dates)
        if not present:
            return self.spark.createDataFrame([], schema)
        folders = [f"{self.path(name)}/{PARTITION}={d.isoformat()}" for d in present]
        return (self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*folders)
                .where(F.col(PARTITION).isin(present)))

    def stored_dates(self, name: str, dates: list | None = None) -> list[dt.date]:
        """The open dates a candle table has a partition for, of ``dates`` or of all."""
        fs, hpath = _fs(self.spark, self.path(name))
        names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
        stored = {dt.date.fromisoformat(n.split("=")[1]) for n in names if n.startswith(f"{PARTITION}=")}
        return sorted(stored if dates is None else stored & set(dates))

    def register_views(self, prefix: str = "") -> list[str]:
        """Register every table as a temporary view named after it, for ``spark.sql``."""
        names = []
        for name in ALL_TABLES:
            self.read(name).createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        return names

    def append(self, name: str, df: DataFrame, grouped: bool = False) -> None:
        """Add rows to a table.

        ``grouped`` says that each date's rows lie together already, as they do
        where they were read from another candle table and not shuffled since, or
        shuffled by date.  They are then written where they are, without another shuffle.
        """
        rows = conform(df, ALL_TABLES[name])
        if name in CANDLE_TABLES:
            _writer(rows if grouped else _by_date(rows), "append").partitionBy(PARTITION).parquet(self.path(name))
        elif name in BY_RUN:
            _writer(rows, "append").partitionBy("run_id").parquet(self.path(name))
        else:
            rows.write.mode("append").parquet(self.path(name))

    def replace_run(self, name: str, df: DataFrame) -> None:
        """Write the rows of the runs in ``df`` in place of those that earlier attempts of these runs left."""
        (conform(df, ALL_TABLES[name]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(self.path(name)))

    def overwrite_dates(self, name: str, df: DataFrame) -> None:
        """Replace exactly the ``open_date`` partitions present in ``df``."""
        (_writer(_by_date(conform(df, ALL_TABLES[name])), "overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION).parquet(self.path(name)))

    def compact(self, name: str, dates: list | None = None) -> None:
        """Rewrite a candle table's partitions with as few files as their size needs.

        Every load adds small files to the dates it touches.
        """
        self.overwrite_dates(name, self.read(name, dates))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a small table: write a new version beside the old one.

        Readers take the latest complete version, so a write that stops half
        way leaves the table as it was.  Of the versions this object wrote, the
        last few stay.
        """
        folder = f"{self.path(name)}/version-{time.time_ns():020d}"
        conform(df, ALL_TABLES[name]).write.parquet(folder)
        written = self._versions.setdefault(name, [])
        written.append(folder)
        while len(written) > KEPT_VERSIONS:
            self._remove(written.pop(0))

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to a fresh staging folder and return it read back.

        Cuts lineage: later writes to the tables it was computed from cannot
        change it, and a retried step reads the same rows.
        """
        folder = f"{self.root}/_staging/{label}-{uuid.uuid4().hex}"
        _writer(df, "errorifexists").parquet(folder)
        self._staged.append(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    @contextmanager
    def scratch(self):
        """Remove what is staged inside the block once it ends."""
        before = len(self._staged)
        try:
            yield
        finally:
            while len(self._staged) > before:
                self._remove(self._staged.pop())

    def _remove(self, folder: str) -> None:
        fs, hpath = _fs(self.spark, folder)
        fs.delete(hpath, True)
