"""candela: OHLCV candle loading and analytics on Apache Spark.

The package loads exchange candle feeds (landed HTTP responses) into a small
warehouse of parquet tables -- raw candles, a fact table and two marts -- keeps
a run ledger, checks data quality, and answers the analytical questions asked
of such a warehouse.  Every transform is a DataFrame -> DataFrame function
built from Spark's built-in expressions, so Catalyst plans it and the work
scales with the cluster.

Layout:
    functions/  column expressions (exact percent change, epoch conversions, ...)
    sources/    readers for stored tables and landed exchange responses
    operators/  DataFrame transforms (facts, ranking, series windows, checks, ...)
    plans/      warehouse tables, keyed upserts and the batch load run
    streaming/  the same load as a restartable Structured Streaming query
    jobs/       one function per report or job, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
