"""Language identification: held-out accuracy on stored documents, and odd rows."""

import math
import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from candela.llm import language
from candela.llm.common import read, remainder


def test_held_out_accuracy(spark):
    docs = read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    model = language.fit(docs.where(remainder("doc_id", 5) != 0))
    found = language.identify(docs.where(remainder("doc_id", 5) == 0), model)
    right, score = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.min("score")).first()
    assert right > 0.97
    assert 0 <= score <= 1


def test_words_first_then_shorter_grams(spark):
    rows = [(1, "der hund", "de"), (2, "the hound", "en"), (3, "the dog", "en"), (4, "ich", "de"), (5, None, "en"), (6, "text", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs)
    assert model.langs == ["de", "en"]
    known, logs = model.look_up(0, ["the", "hunden"])
    assert known.tolist() == [True, False] and logs[0].argmax() == 1
    assert (model.unseen("hunden") == model.look_up(4, ["<hun", "hund"])[1].mean(0)).all()
    assert (model.unseen("xicx") == model.look_up(2, ["ic"])[1][0]).all()
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 !?", "x"), (4, "漢字", "x"), (5, "THE DOG", "x"), (5, "THE DOG", "x")],
                                "doc_id long, text string, score string")
    found = [(r.doc_id, r.lang_pred) for r in language.identify(odd, model).orderBy("doc_id").collect()]
    assert found == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "en"), (5, "en")]


def test_rare_terms_count_as_much_as_those_in_memory(spark):
    rows = [(1, "der hund und die katze", "de"), (2, "the hound and the cat", "en"), (3, "the dog sat", "en"), (4, "ich bin der", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    texts = ["katze", "cat", "hunden", "xicx", "the katze", "sat hund hund", "漢字", "12", None, ""]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole, small = ({r.doc_id: (r.lang_pred, round(r.score, 9)) for r in language.identify(asked, language.fit(docs, model_terms=n)).collect()} for n in (1000, 1))
    assert len(small) == len(texts) and small == whole


def plain_language(rows, text):
    """Language and score by the definition, with plain dictionaries."""
    words = lambda content: re.findall(r"[^\W\d_]+", (content or "").lower())
    cut = lambda word, n: [word] if n == 0 else list(word) if n == 1 else [f"<{word}>"[i : i + n] for i in range(len(word) + 3 - n)]
    langs = sorted({lang for _, content, lang in rows if lang and words(content)})
    counts = {(lang, n): Counter(g for _, content, own in rows if own == lang for w in words(content) for g in cut(w, n)) for lang in langs for n in range(5)}
    kinds = {n: len(set().union(*(counts[lang, n] for lang in langs))) for n in range(5)}
    sums = []
    for lang in langs:
        log = lambda n, g: math.log((counts[lang, n][g] + 0.1) / (counts[lang, n].total() + 0.1 * kinds[n]))
        total = math.log((counts[lang, 0].total() + 1) / sum(counts[other, 0].total() + 1 for other in langs))
        for word in words(text):
            for n in (0, 4, 3, 2, 1):
                if known := [g for g in cut(word, n) if any(counts[other, n][g] for other in langs)]:
                    total += sum(log(n, g) for g in known) / len(known)
                    break
        sums.append(total)
    if not words(text):
        return "und", 0
    return langs[sums.index(max(sums))], 1 / sum(math.exp(x - max(sums)) for x in sums)


def test_equals_plain_counting(spark):
    rng = random.Random(3)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(rng.randint(0, 12)))
    rows = [(i, make(letters), lang) for i in range(30) for letters, lang in (("abcde", "x"), ("cdefg", "y"), ("efgah", "z"))]
    rows += [(90, None, "x"), (91, "12", "w"), (92, "abc", None)]
    texts = [make("abcdefgh") for _ in range(60)] + ["", None, "9", "qqq", "a" * 3000]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for held in (100_000, 200, 3):  # all terms in memory, all but some words, and almost none
        found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(asked, language.fit(docs, model_terms=held)).collect()}
        for i, text in enumerate(texts):
            lang, score = plain_language(rows, text)
            assert found[i][0] == lang and abs(found[i][1] - score) < 1e-4, (held, text)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "the dog", None)], "doc_id long, text string, lang string")
    model = language.fit(docs)
    assert [(r.lang_pred, r.score) for r in language.identify(docs, model).collect()] == [("und", 0.0)]
    assert language.identify(docs.limit(0), model).count() == 0
