"""The load run: exchange answers -> raw -> fact -> marts -> checks -> ledger.

One run has four stages:

* ``extract_raw`` decodes every status-200 response and stages the offers, so
  a malformed payload fails the run before any table is written.  It appends to
  ``raw_klines`` the winning offer of every key not stored yet (first write
  wins: earliest by fetched_at, response_id, payload position).
* ``transform_fact`` and ``build_marts`` bring ``fact_price_ohlcv`` and both
  marts up to date, for every date that their source changed since their last
  run.  An offer of a stored key counts as a change, so replaying a run after a
  stop repairs the dates it touched.
* ``quality_checks`` records the quality report.

The stages share nothing but stored tables, so each can run alone, as separate
tasks of a scheduler.  Every run appends a start and a finish event to the run
ledger.  A failed check is recorded and then raised (``QualityGateError``)
after the writes, which stay in place.  ``full_refresh`` covers every date.

``run_exchange_load`` does all of it in one go: it also plans the requests and
sends them.
"""

import datetime as dt
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from candela import schemas
from candela.functions.timeconv import ntz_literal
from candela.operators.ingest import requests_after
from candela.operators.quality import QualityGateError, date_stats, report_from_stats
from candela.operators.runs import COUNTERS, fold_run_ledger
from candela.plans import upserts
from candela.plans.warehouse import ALL_TABLES, PARTITION, Warehouse, require_keys
from candela.schemas import KEY, SERIES
from candela.sources.exchange import Exchange
from candela.sources.responses import MEASURES, first_offers, offers

STAGES = ("extract_raw", "transform_fact", "build_marts", "quality_checks")
# What each stage reads; a date is behind where one of these began work on it later.
SOURCES = {"transform_fact": ["extract_raw"], "build_marts": ["transform_fact"],
           "quality_checks": ["extract_raw", "transform_fact"]}


@dataclass
class LoadOutcome:
    run_id: int
    status: str = "running"
    raw_inserted_rows: int = 0
    fact_affected_rows: int = 0
    mart_hourly_rows: int = 0
    mart_top_movers_rows: int = 0
    failed_checks: list = field(default_factory=list)
    error_message: str | None = None
    dates: list = field(default_factory=list)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def record_event(wh: Warehouse, run_id: int, kind: str, status: str, when: dt.datetime,
                 counters=(0, 0, 0, 0), error: str | None = None) -> None:
    """Append one start or finish event.  Every attempt of a run has events of its own, so a later success counts."""
    event_id = uuid.uuid4().int >> 65
    row = (event_id, run_id, kind, when, status, *[int(c) if c is not None else None for c in counters], error)
    wh.append("run_events", wh.spark.createDataFrame([row], schemas.RUN_EVENTS))


def refresh_ledger(wh: Warehouse) -> DataFrame:
    """Rewrite ``pipeline_runs`` as the fold of all run events, and return it."""
    wh.overwrite("pipeline_runs", fold_run_ledger(wh.read("run_events")))
    return wh.read("pipeline_runs")


class Progress:
    """Which dates each stage has covered, from ``stage_progress``.

    The table is bounded by the calendar: one row per stage and day, with the
    time (``time.time_ns``) at which the stage last began work on the date.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.known = {(r["stage"], r["open_date"]): r["version"] for r in wh.read("stage_progress").collect()}

    def behind(self, stage: str) -> list[dt.date]:
        """The dates that changed in the sources of ``stage`` since it last began work on them."""
        return sorted({date for (source, date), version in self.known.items()
                       if source in SOURCES[stage] and version > self.known.get((stage, date), 0)})

    def cover(self, stage: str, dates: list[dt.date], began: int | None = None) -> None:
        self.known |= {(stage, date): began or time.time_ns() for date in dates}

    @contextmanager
    def catching_up(self, stage: str, everything: bool = False):
        """The dates ``stage`` has to work on (None for every date); covered once the block ends without error."""
        began = time.time_ns()
        dates = None if everything else self.behind(stage)
        yield dates
        self.cover(stage, self.wh.stored_dates("raw_klines", dates), began)

    def save(self) -> None:
        rows = [(*key, version) for key, version in self.known.items()]
        self.wh.overwrite("stage_progress", self.wh.spark.createDataFrame(rows, ALL_TABLES["stage_progress"]).coalesce(1))


def update_cursors(wh: Warehouse, stored: DataFrame) -> None:
    """Move the per-series cursors up to the latest of the ``stored`` candles; late ones never move them back."""
    latest = stored.groupBy(*SERIES).agg(F.max("open_time").alias("last_open_time"))
    merged = wh.read("series_cursors").unionByName(latest).groupBy(*SERIES).agg(F.max("last_open_time").alias("last_open_time"))
    wh.overwrite("series_cursors", merged.coalesce(1))


def import_raw(wh: Warehouse, raw: DataFrame) -> int:
    """Bring candles stored elsewhere (a ``raw_klines`` table) into the warehouse.

    Keys must be non-NULL and distinct; a repeated one is an error that names
    it.  Keys already in the warehouse are skipped.  Returns the rows added.
    """
    repeated = raw.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).where("n > 1").first()
    if repeated:
        raise ValueError("candle stored more than once: " + ", ".join(str(repeated[k]) for k in KEY))
    new = require_keys(raw).withColumn(PARTITION, F.to_date("open_time"))
    if wh.stored_dates("raw_klines"):
        new = new.join(wh.read("raw_klines").select(*KEY, PARTITION), on=KEY + [PARTITION], how="left_anti")
    added = Observation("imported")
    wh.append("raw_klines", new.observe(added, F.count(F.lit(1)).alias("rows")))
    progress = Progress(wh)
    progress.cover("extract_raw", wh.stored_dates("raw_klines"))
    progress.save()
    update_cursors(wh, wh.read("raw_klines"))
    return int(added.get["rows"])


def stage_offers(wh: Warehouse, responses: DataFrame, as_of: Column | dt.datetime | None = None) -> DataFrame:
    """Decode the candles of all responses (strict) and stage them; landing copies change no winner.

    With ``as_of`` only candles that closed before it count: a time, or a column
    of the responses.  ``fetched_at`` leaves out candles that were still forming.
    """
    offered = offers(responses, strict=True, copies=True)
    if as_of is not None:
        limit = as_of if isinstance(as_of, Column) else ntz_literal(as_of)
        offered = offered.where(limit.isNull() | (F.col("close_time") < limit))
    return wh.stage(offered.select(*KEY, *MEASURES, "close_time", "fetched_at", "response_id", "position"), "offers")


def offered_dates(staged: DataFrame) -> list:
    """Distinct UTC open dates of staged offers.

    Bounded by the calendar (one value per day), so it is collected and used
    as a static partition filter on every table the run reads.
    """
    return sorted(r[0] for r in staged.select(F.to_date("open_time")).distinct().collect())


def insert_if_absent(wh: Warehouse, staged: DataFrame, dates, run_time: dt.datetime) -> DataFrame:
    """Append the winning offer of every key not yet stored; return the inserted rows."""
    key = KEY + [PARTITION]
    winners = first_offers(staged).withColumn(PARTITION, F.to_date("open_time"))
    # Stored keys of the touched dates can be far more than the batch offers;
    # a semi-join with the offered keys (the small, staged side, which the
    # planner can broadcast) keeps only the stored keys that matter before
    # the anti-join.
    stored = wh.read("raw_klines", dates).select(*key).join(winners.select(*key), on=key, how="left_semi")
    new = (require_keys(winners.join(stored, on=key, how="left_anti"))
           .withColumn("created_at", ntz_literal(run_time)))
    inserted = wh.stage(new.select(*KEY, *MEASURES, "close_time", "created_at", PARTITION), "inserted")
    wh.append("raw_klines", inserted)
    return inserted


def concurrently(*steps):
    """Run independent steps as concurrent Spark jobs; return their results in order.

    Each step submits its own jobs from its own thread, so the scheduler can
    fill idle slots of one job with tasks of another.  The first error is raised.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def refresh_marts(wh: Warehouse, dates, run_time: dt.datetime, with_stats: bool) -> tuple[int, int]:
    """Refresh both marts (and, if asked, the check statistics) from the fact table, concurrently."""
    steps = [lambda: upserts.refresh_mart_hourly(wh, dates, run_time),
             lambda: upserts.refresh_mart_top_movers(wh, dates, run_time)]
    if with_stats:
        steps.append(lambda: refresh_quality_stats(wh, dates))
    results = concurrently(*steps)
    return results[0], results[1]


def rebuild(wh: Warehouse, run_time: dt.datetime | None = None) -> tuple[int, int, int]:
    """Refresh fact, both marts and the check statistics from all of raw."""
    run_time = run_time or _now()
    progress = Progress(wh)
    with wh.scratch():
        with progress.catching_up("transform_fact", everything=True):
            fact = upserts.refresh_fact(wh, None, run_time)
        with progress.catching_up("build_marts", everything=True), progress.catching_up("quality_checks", everything=True):
            hourly, movers = refresh_marts(wh, None, run_time, with_stats=True)
    progress.save()
    return fact, hourly, movers


def refresh_quality_stats(wh: Warehouse, dates=None) -> None:
    """Re-count the check statistics of ``dates`` (every date when None).

    The table has one row per date, so it is merged and rewritten whole.
    """
    fresh = date_stats(wh.read("raw_klines", dates), wh.read("fact_price_ohlcv", dates))
    kept = wh.read("quality_stats")
    if dates is not None:
        kept = kept.where(~F.col(PARTITION).isin(list(dates)))
    else:
        kept = kept.limit(0)
    wh.overwrite("quality_stats", wh.stage(kept.unionByName(fresh), "quality-stats"))


def run_quality(wh: Warehouse, run_id: int, dates=None) -> list[str]:
    """Refresh the statistics of ``dates``, record the report, and return the failed checks.

    Only the dates a run rewrote are re-counted; the report sums the
    per-date statistics, so it covers the whole raw and fact tables.  A
    repeated run replaces its report.
    """
    if dates is None or dates:
        refresh_quality_stats(wh, dates)
    rows = report_from_stats(wh.read("quality_stats")).collect()  # one row per check
    wh.replace_run("quality_reports", wh.spark.createDataFrame(
        [(run_id, r["ordinal"], r["check"], r["status"]) for r in rows], ALL_TABLES["quality_reports"]).coalesce(1))
    return [r["check"] for r in sorted(rows, key=lambda r: r["ordinal"]) if r["status"] == "failed"]


def run_load(wh: Warehouse, responses: DataFrame | Callable[[], DataFrame] | None, run_id: int,
             run_time: dt.datetime | None = None, full_refresh: bool = False, stages=STAGES,
             raise_on_failed_checks: bool = True, as_of: Column | dt.datetime | None = None) -> LoadOutcome:
    """One load run, or some of its ``stages``; see the module docstring.

    ``responses`` are landed responses, or a function that gets them as part of
    the run.  Only ``extract_raw`` reads them.  ``as_of``: see ``stage_offers``.
    """
    run_time = run_time or _now()
    out = LoadOutcome(run_id=run_id)
    record_event(wh, run_id, "start", "running", run_time)
    progress = Progress(wh)
    try:
        with wh.scratch():
            if "extract_raw" in stages:
                offered = stage_offers(wh, responses() if callable(responses) else responses, as_of)
                out.dates = offered_dates(offered)
                # Noted before the write: should the run stop right after it, the next one still refreshes these dates.
                progress.cover("extract_raw", out.dates)
                progress.save()
                out.raw_inserted_rows = insert_if_absent(wh, offered, out.dates, run_time).count()
                if out.raw_inserted_rows:
                    update_cursors(wh, wh.read("raw_klines", out.dates))
            if "transform_fact" in stages:
                with progress.catching_up("transform_fact", full_refresh) as dates:
                    out.fact_affected_rows = upserts.refresh_fact(wh, dates, run_time)
            if "build_marts" in stages:
                with progress.catching_up("build_marts", full_refresh) as dates:
                    out.mart_hourly_rows, out.mart_top_movers_rows = refresh_marts(wh, dates, run_time, with_stats=False)
            if "quality_checks" in stages:
                with progress.catching_up("quality_checks", full_refresh) as dates:
                    out.failed_checks = run_quality(wh, run_id, dates)
        progress.save()
        out.status = "failed" if out.failed_checks else "success"
        if out.failed_checks:
            out.error_message = "quality checks failed: " + ", ".join(out.failed_checks)
    except Exception as exc:
        out.status = "failed"
        out.error_message = f"{type(exc).__name__}: {exc}"
        record_event(wh, run_id, "finish", out.status, _now(), _counters(out), out.error_message)
        raise
    record_event(wh, run_id, "finish", out.status, _now(), _counters(out), out.error_message)
    if out.failed_checks and raise_on_failed_checks:
        raise QualityGateError(out.failed_checks)
    return out


def settings_requests(wh: Warehouse, settings: DataFrame) -> DataFrame:
    """What an hourly run asks the exchange for: the candles after each series' cursor, by the load settings."""
    return requests_after(wh.read("series_cursors").withColumnRenamed("last_open_time", "cursor"), settings)


def fetch_and_land(wh: Warehouse, requests: DataFrame, exchange: Exchange, run_id: int) -> DataFrame:
    """Send ``requests``, land every answer under ``run_id``, and return all answers that run has landed."""
    planned = wh.stage(requests, "requests")
    wh.append("kline_responses", exchange(planned).withColumn("run_id", F.lit(run_id).cast("bigint")))
    return wh.read("kline_responses").where(F.col("run_id") == run_id)


def run_exchange_load(wh: Warehouse, requests: DataFrame, exchange: Exchange, run_id: int, **options) -> LoadOutcome:
    """The whole run: send ``requests``, land the answers and load them through to the marts.

    ``requests`` are ``settings_requests`` for the hourly run, or
    ``operators.ingest.gap_requests`` to repair gaps.  Candles that had not
    closed by the ``as_of`` of their request are left for a later run.
    ``options`` go to ``run_load``.
    """
    return run_load(wh, lambda: fetch_and_land(wh, requests, exchange, run_id), run_id, as_of=F.col("as_of"), **options)


def _counters(out: LoadOutcome):
    return tuple(getattr(out, c) for c in COUNTERS)
