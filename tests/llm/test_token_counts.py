"""Token counts against the tokenizer library's own unigram search over the same pieces."""

import os
import random

import pytest
from tokenizers import Tokenizer, models

from candela.llm.token_counts import TokenCounter, count_tokens


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    rng = random.Random(3)
    letters = "  \n\t ab'sREtheé1٣½漢\U0001f389!?▁"
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(4000)] + ["", "the and ing " * 5000, "x" * 20_000]


def test_counts_equal_the_library(model_path):
    counter = TokenCounter(open(model_path, "rb").read())
    pieces = counter.library
    # Pieces that are no text, such as control pieces, never match.
    scores = [(f"\0{i}", -99.0) for i in range(3)] + [(pieces.id_to_piece(i), -99.0) for i in range(3, 259)]
    library = Tokenizer(models.Unigram(scores + list(counter.pieces.items()), unk_id=0, byte_fallback=True))
    for text in texts():
        normal = pieces.normalize(text) if text else ""
        assert counter(text) == len(library.encode(normal, add_special_tokens=False).ids), text


def test_table_with_odd_rows(spark, model_path):
    rows = [(1, "the and", "x"), (1, "the and", "x"), (2, None, None), (3, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = count_tokens(docs, model_path).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in found) == [(1, 2), (1, 2), (2, 0), (3, 0)]
    assert count_tokens(docs.limit(0), model_path).count() == 0
