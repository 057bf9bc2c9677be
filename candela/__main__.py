"""Command-line entry point, for ``spark-submit`` or ``python -m candela``.

    load     one load run into a warehouse: from a landing folder, or asking the exchange itself
    repair   fetch and load the candles missing inside stored series
    stream   the load as a stream over a landing folder (to its end, or hourly)
    rebuild  refresh fact, marts and check statistics of a warehouse from raw
    compact  merge the small files that loads left in the candle tables
    report   run one report over a tables folder and write it as parquet
"""

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from candela import schemas
from candela.functions.timeconv import ntz_literal
from candela.jobs import analytics, diagnostics, ingest, runs
from candela.operators.ingest import gap_requests
from candela.operators.quality import QualityGateError
from candela.plans import load
from candela.plans.warehouse import CANDLE_TABLES, Warehouse
from candela.sources.exchange import http_exchange
from candela.streaming import load_stream

REPORT_MODULES = [analytics, diagnostics, ingest, runs]


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv=None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="candela")
    sub = parser.add_subparsers(dest="command", required=True)
    p_load = sub.add_parser("load")
    p_load.add_argument("--warehouse", required=True)
    p_load.add_argument("--landing", help="folder of landed responses")
    p_load.add_argument("--exchange", help="URL of the exchange's kline endpoint; needs --settings")
    p_load.add_argument("--settings", help="parquet folder of the load settings: which series to ask for")
    p_load.add_argument("--run-id", type=int, required=True)
    p_load.add_argument("--stage", action="append", choices=load.STAGES, help="run only this stage; may be repeated")
    p_load.add_argument("--as-of", type=dt.datetime.fromisoformat, help="leave out candles not closed by this UTC time")
    p_load.add_argument("--full-refresh", action="store_true")
    p_repair = sub.add_parser("repair")
    p_repair.add_argument("--warehouse", required=True)
    p_repair.add_argument("--exchange", required=True)
    p_repair.add_argument("--run-id", type=int, required=True)
    p_stream = sub.add_parser("stream")
    p_stream.add_argument("--warehouse", required=True)
    p_stream.add_argument("--landing", required=True)
    p_stream.add_argument("--checkpoint", required=True)
    p_stream.add_argument("--hourly", action="store_true", help="keep running with an hourly trigger")
    p_stream.add_argument("--closed-only", action="store_true", help="leave out candles still forming when fetched")
    p_rebuild = sub.add_parser("rebuild")
    p_rebuild.add_argument("--warehouse", required=True)
    p_compact = sub.add_parser("compact")
    p_compact.add_argument("--warehouse", required=True)
    p_report = sub.add_parser("report")
    p_report.add_argument("name")
    p_report.add_argument("--tables", required=True)
    p_report.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    if args.command == "load" and not (args.landing or (args.exchange and args.settings)) and "extract_raw" in (args.stage or load.STAGES):
        parser.error("load needs --landing, or --exchange and --settings")

    spark = spark or SparkSession.builder.appName(f"candela-{args.command}").getOrCreate()
    if args.command == "report":
        _report(args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
        return 0
    wh = Warehouse(spark, args.warehouse)
    wh.setup()
    try:
        if args.command == "load":
            options = {"stages": args.stage or load.STAGES, "full_refresh": args.full_refresh}
            if args.exchange and args.settings:
                settings = spark.read.schema(schemas.LOAD_SETTINGS).parquet(args.settings)
                if args.as_of:
                    settings = settings.withColumn("as_of", F.least("as_of", ntz_literal(args.as_of)))
                load.run_exchange_load(wh, load.settings_requests(wh, settings), http_exchange(args.exchange), args.run_id, **options)
            else:
                landed = args.landing and spark.read.schema(schemas.KLINE_RESPONSES).parquet(args.landing)
                load.run_load(wh, landed, args.run_id, as_of=args.as_of, **options)
        elif args.command == "repair":
            load.run_exchange_load(wh, gap_requests(wh.read("raw_klines")), http_exchange(args.exchange), args.run_id)
        elif args.command == "rebuild":
            load.rebuild(wh)
        elif args.command == "compact":
            for table in CANDLE_TABLES:
                wh.compact(table)
        else:
            query = load_stream.run_load_stream(spark, wh, args.landing, args.checkpoint, available_now=not args.hourly,
                                                as_of=F.col("fetched_at") if args.closed_only else None)
            if args.hourly:
                query.awaitTermination()
    except QualityGateError as err:
        print(str(err), file=sys.stderr)
        return 2
    finally:
        load.refresh_ledger(wh)
    return 0


if __name__ == "__main__":
    sys.exit(main())
