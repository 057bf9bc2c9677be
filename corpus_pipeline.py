"""The training-corpus pipeline: filters, de-duplicates, decontaminates, redacts and encodes the stored documents.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it kept, and all but the last return documents with the same columns.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import bpe, decontaminate, near_copies, personal_data, quality
from candela.llm.common import read, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, learned from the stored labels, accepts."""
    return quality.keep_good(docs, read(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return near_copies.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages from the benchmark."""
    return decontaminate.remove_contaminated(docs, read(spark, folder, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and the words that reveal it replaced; ``n_chars`` follows the text."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Per document its byte-level BPE ids, packed as little-endian unsigned 32-bit integers, their number, and a digest of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = bpe.decode(bpe.encode(docs.select("doc_id", "text"), ranks).drop("text"), ranks)
    return coded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; what a stage returns is written before the next one reads it."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
