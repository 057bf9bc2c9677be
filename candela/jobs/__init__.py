"""Reports and jobs, one function each, taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the stored tables as ``<table>.parquet``
datasets (raw_klines, kline_responses, run_events, load_settings).  Every
function returns a DataFrame; nothing is collected.
"""
