"""The last stage of the corpus pipeline."""

from hashlib import sha256

import corpus_pipeline
import pyarrow as pa

from candela.llm.common import limit_batches


def test_encoded_documents_decode_to_their_text(spark):
    texts = {1: "Two words", 2: "é 漢字\n", 3: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.encode_tokens(spark, docs, "").collect()}
    assert found == {i: sha256(text.encode()).hexdigest() for i, text in texts.items()}


def test_tasks_hold_little_text_at_a_time(spark):
    limit_batches(spark)
    docs = spark.range(0, 120, numPartitions=1).selectExpr("repeat('word ', 20000) AS text")
    sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [batch.nbytes]}) for batch in batches), "n long").collect()
    assert sum(row.n for row in sizes) >= 12_000_000 and max(row.n for row in sizes) < 3_000_000
