"""Tokenizer alignment against a plain comparison of byte ranges."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from candela.llm import alignment, jobs

FOLDER = os.environ.get("TOKENIZER_DIR")
TEXTS = ["The internationalisation of tokenizers, naïvely: 12345!", "", None, " ", "a", "The cat sat. The cat sat.", "The cat sat. The cat sat.",
         "Grüße 😀\n\n\tindent  twice", "half-width ＡＢ and ligature ﬁ", "marked ▁ space", "<|endoftext|> </s> <s>",
         "zero\x00byte", "long " * 3000 + "end.", "ünïcödé" * 400]


def _expected(texts):
    a_tok = tokenizers.Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a_tok.encode_special_tokens = True
    b_tok = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    letters = alignment.byte_letters()
    rows, documents = [], Counter()
    for text in texts:
        whole = b" " + (text or "").encode()
        a = a_tok.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_tok.encode(text or "")
        a_bytes = [bytes(letters[c] for c in a_tok.id_to_token(i)) for i in a]
        pieces = [b_tok.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_tok.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            rows.append(None)
            continue
        spans = []
        for ids, parts in ((a, a_bytes), (b, b_bytes)):
            at, side = 0, []
            for i, part in zip(ids, parts):
                side.append((i, at, at + len(part)))
                at += len(part)
            spans.append(side)
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in spans)
                          for low, high in zip([0, *ends], ends))
        first, links = 0, []
        for i, s, e in spans[0]:
            while spans[1][first][2] <= s:
                first += 1
            j = first
            while j < len(b) and spans[1][j][1] < e:
                links.append((i, spans[1][j][0]))
                j += 1
        documents.update(set(links))
        rows.append((len(a), len(b), len(ends), links, groups))
    most = Counter()
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else
            (*r[:3], len(r[3]), sum(documents[x] == most[x[0]] for x in r[3]), sum(documents[x] for x in r[3]),
             hashlib.sha256(r[4].encode()).hexdigest()) for r in rows]


@pytest.mark.parametrize("broadcast", [0, 40, 10**6])
def test_alignment_equals_comparison_of_byte_ranges(spark, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr(alignment.with_link_strength, "__defaults__", (broadcast,))
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.tokenizer_alignment(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(_expected(TEXTS)))


def test_empty_tables_and_clashing_columns(spark):
    models = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
    df = spark.createDataFrame([(1, "Hello there", "x")], "doc_id long, text string, groups string")
    row = alignment.align(df, *models).first()
    assert row["groups"].count(";") + 1 == row["n_groups"] and len(row["a_ids"]) == 2
    assert alignment.align(df.limit(0), *models).where(F.col("n_groups") > 0).count() == 0
