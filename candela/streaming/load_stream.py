"""Continuous loading of landed responses with Structured Streaming.

``readStream`` over the landing folder (parquet files of landed responses)
feeds ``foreachBatch``, which runs the same load as a batch run on each
micro-batch: responses that carry no usable candles go to the quarantine
table, the rest are decoded, new keys are appended to raw (first write wins),
the dates the batch offers are rewritten in fact and both marts, the quality
report and the ledger get one entry per micro-batch, and two small serving
tables -- per-series cursors and the latest candle per symbol -- are kept.

No streaming state store is needed: the warehouse tables are the state.  A
micro-batch replayed after a crash (its writes done, its offset not yet
committed) inserts nothing new, because its keys are already stored, and
rewrites the same dates to the same values, so restarts neither lose nor
duplicate rows.  A failed check is recorded and does not stop the stream; a
catch-up run (``availableNow``) raises ``QualityGateError`` to the caller when
it ends if any micro-batch failed a check.
"""

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela import schemas
from candela.operators.aggregates import latest_first_key
from candela.operators.quality import QualityGateError
from candela.plans import load
from candela.plans.warehouse import Warehouse, is_directory
from candela.sources.responses import distinct_responses, with_verdict

def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    A landing folder is streamed as is.  A single landed file is turned into
    a glob that matches exactly that file (its last character as a one-letter
    class), because the file source treats a plain path as a folder.
    """
    if is_directory(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _reader(spark: SparkSession, schema, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def read_landed_responses(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed responses, with the fixed response schema."""
    return _reader(spark, schemas.KLINE_RESPONSES, max_files_per_trigger).parquet(
        stream_source_path(spark, landing))


def quarantine(wh: Warehouse, responses: DataFrame) -> DataFrame:
    """Append responses without usable candles to ``response_quarantine``; return the usable ones.

    A response id already quarantined (a landing copy in a later micro-batch,
    or a replayed batch) is not added again.
    """
    scanned = with_verdict(distinct_responses(responses))
    bad = scanned.where(F.col("verdict").isin("error_status", "malformed")).select(
        "response_id", "symbol", "interval", "fetched_at", "http_status", F.col("verdict").alias("reason"))
    stored = wh.read("response_quarantine").select("response_id")
    wh.append("response_quarantine", wh.stage(bad.join(stored, on="response_id", how="left_anti"), "quarantine"))
    return scanned.where(F.col("verdict").isin("ok", "empty")).drop("verdict", "candle_count")


def update_latest_candles(wh: Warehouse, inserted: DataFrame) -> None:
    """Fold newly stored candles into the latest candle per symbol.

    The table holds one row per symbol, so it is merged with the new rows and
    rewritten whole; late candles never move it back.
    """
    candidates = wh.read("latest_candles").unionByName(
        inserted.select("symbol", "interval", "open_time", "close_price", "volume"))
    row = F.min_by(F.struct("interval", "open_time", "close_price", "volume"), latest_first_key())
    latest = candidates.groupBy("symbol").agg(row.alias("r")).select(
        "symbol", "r.interval", "r.open_time", "r.close_price", "r.volume")
    wh.overwrite("latest_candles", latest)


def seed_latest_candles(wh: Warehouse) -> None:
    """Build the latest candles from all stored raw candles."""
    update_latest_candles(wh, wh.read("raw_klines"))


def run_base(spark: SparkSession, checkpoint: str) -> int:
    """Where the run ids of the micro-batches of one checkpoint start.

    Spark gives every checkpoint a random id.  Its first 31 bits lead the run
    ids, so a new checkpoint never repeats those of an older one, while a
    replayed micro-batch keeps its own.
    """
    stream_id = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return (uuid.UUID(stream_id).int >> 97) << 32


class LoadStream:
    """The foreachBatch sink of the load stream; collects micro-batch outcomes."""

    def __init__(self, wh: Warehouse, checkpoint: str, stages=load.STAGES, as_of: Column | None = None):
        self.wh = wh
        self.checkpoint = checkpoint
        self.stages = stages
        self.as_of = as_of
        self.outcomes: list[load.LoadOutcome] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        wh = self.wh
        with wh.scratch():
            outcome = load.run_load(wh, lambda: quarantine(wh, batch), run_base(wh.spark, self.checkpoint) + batch_id,
                                    stages=self.stages, raise_on_failed_checks=False, as_of=self.as_of)
            # All stored rows of the offered dates, not only this attempt's inserts,
            # so a replay after a crash still folds rows an earlier attempt stored.
            update_latest_candles(wh, wh.read("raw_klines", outcome.dates))
            load.refresh_ledger(wh)
        self.outcomes.append(outcome)


def run_load_stream(spark: SparkSession, wh: Warehouse, landing: str, checkpoint: str,
                    available_now: bool = True, processing_time: str = "1 hour",
                    max_files_per_trigger: int | None = None, raise_on_failed_checks: bool = True,
                    stages=load.STAGES, as_of: Column | None = None):
    """Start the load stream; with ``available_now`` run it to the end of the landed files.

    ``stages`` may leave out tables that nobody reads from this warehouse.
    ``as_of`` is a column of the responses: only candles that closed before it
    are stored, so ``fetched_at`` keeps out those that were still forming.
    Returns the ``StreamingQuery`` (still running when ``available_now`` is False).
    """
    sink = LoadStream(wh, checkpoint, stages, as_of)
    writer = (read_landed_responses(spark, landing, max_files_per_trigger).writeStream
              .foreachBatch(sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        failed = sorted({c for o in sink.outcomes for c in o.failed_checks})
        if failed and raise_on_failed_checks:
            raise QualityGateError(failed)
    return query


def run_quarantine_stream(spark: SparkSession, wh: Warehouse, landing: str, checkpoint: str,
                          max_files_per_trigger: int | None = None):
    """Route landed responses without usable candles to ``response_quarantine``, to the end of the landed files."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        quarantine(wh, batch)
    query = (read_landed_responses(spark, landing, max_files_per_trigger).writeStream
             .foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def run_ledger_stream(spark: SparkSession, wh: Warehouse, events_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None):
    """Maintain ``pipeline_runs`` from a stream of run events, to the end of the landed files.

    Each micro-batch appends the events not stored yet (by event_id) and
    re-folds the ledger, so a finish read before its start applies once the
    start arrives, and replays add nothing.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        stored = wh.read("run_events").select("event_id")
        new = batch.dropDuplicates(["event_id"]).join(stored, on="event_id", how="left_anti")
        wh.append("run_events", wh.stage(new, "events"))
        load.refresh_ledger(wh)
    reader = _reader(spark, schemas.RUN_EVENTS, max_files_per_trigger)
    query = (reader.parquet(stream_source_path(spark, events_path)).writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query
