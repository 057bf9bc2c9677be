"""Helpers that the text operators share: bounded Arrow batches, stored intermediate tables, id buckets."""

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from candela.plans.warehouse import new_work_folder

SLICE_BYTES = 1 << 20
BATCH_BYTES = 2 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# ASCII letters in lower case; every other byte, so every other character of UTF-8 text, stays as it is.
LOWER = bytes(range(256)).lower()


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df``, written to a new folder of the cluster's shared checkpoint folder and read again.

    This cuts the lineage, and the rows survive the loss of executors.
    """
    folder = new_work_folder(df.sparkSession, "text")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small(ids: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """A table of a few numbers per row, marked for broadcast if it has at most ``rows`` of them; else Spark joins by shuffle."""
    return F.broadcast(ids) if ids.count() <= rows else ids


def remainder(column: str, by: int):
    """crc32 of the id as text, modulo ``by``: the same fold on every run and machine."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % by


def limit_batches(spark: SparkSession, size: int = BATCH_BYTES) -> None:
    """Lower the session's size limit of Arrow batches to ``size``; a lower limit stays.

    Each task holds a batch on the JVM side and again in its Python worker, and both keep that memory for later tasks.
    """
    now = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(BATCH_SETTING))
    if not 0 < now <= size:
        spark.conf.set(BATCH_SETTING, size)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES):
    """Cut a batch so that one slice holds about ``limit`` bytes of text, or a single longer row."""
    sizes = pa.compute.binary_length(batch.column(column)).to_pylist()
    first = total = 0
    for i, n in enumerate(sizes):
        if total and total + (n or 0) > limit:
            yield batch.slice(first, i - first)
            first, total = i, 0
        total += n or 0
    if first < len(sizes):
        yield batch.slice(first)


def with_computed(df: DataFrame, column: str, fields: list[StructField], start,
                  limit: int = SLICE_BYTES) -> DataFrame:
    """``df`` plus ``fields``, computed in Python from one text column.

    ``start()`` runs once per task and returns a function from a list of texts
    to one list of values per field; a list holds about ``limit`` bytes.  Existing columns of those names are
    replaced.  All other columns pass through untouched.
    """
    limit_batches(df.sparkSession, max(limit, BATCH_BYTES))
    kept = df.drop(*[f.name for f in fields])
    schema = StructType(kept.schema.fields + fields)
    types, names = [to_arrow_type(f.dataType) for f in fields], schema.names

    def run(batches):
        compute = start()
        for batch in batches:
            for part in slices(batch, column, limit):
                made = compute(part.column(column).to_pylist())
                arrays = [pa.array(values, kind) for values, kind in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, *arrays], names=names)
            pa.default_memory_pool().release_unused()

    return kept.mapInArrow(run, schema)
