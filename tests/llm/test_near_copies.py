"""Near-duplicate groups against a comparison of every pair, and components against a union-find."""

import random
import re

import pytest
from pyspark.sql import functions as F

from candela.llm.components import components
from candela.llm.near_copies import groups, keep_one_of_each


def plain_groups(texts, size):
    """Component per id, by comparing all pairs of shingle sets."""
    sets, root = {}, {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(words[a : a + size]) for a in range(max(1, len(words) - size + 1))} if words else set()
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in texts}


def sample():
    rng = random.Random(8)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnop")
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 10, 60, 200]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 30))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        # A chain: each text differs a little from the one before.
        for _ in range(6):
            base[rng.randrange(len(base))] = word()
            texts.append(" ".join(base).upper())
    texts += [None, "", " \n", "é É", "É é", "one", "One", "one two", "a b c d", "a  b\tc\nd", "x " * 30_000]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("size", [4, 5])
def test_groups_equal_comparison_of_all_pairs(spark, size):
    texts = sample()
    docs = spark.createDataFrame([(i, text, "x") for i, text in texts.items()], "doc_id long, text string, band string")
    found = {r.id: (r.n, r.component) for r in groups(docs, size=size).collect()}
    assert found == plain_groups(texts, size)
    kept = keep_one_of_each(docs, size=size)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, root) in found.items() if i == root}


def test_scattered_changes_are_no_near_copy_by_default(spark):
    words = [f"w{i}" for i in range(363)]
    changed = [f"new{i}" if i % 36 == 18 else word for i, word in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert keep_one_of_each(docs).count() == 2  # similar to 0.76 by five words, and to 0.80 by four
    assert keep_one_of_each(docs, size=4).count() == 1


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (2, "a b c d e")], "doc_id long, text string")
    assert sorted(keep_one_of_each(docs).collect(), key=str) == sorted(docs.where("doc_id is null or doc_id = 1").collect(), key=str)
    assert groups(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 300)] + [(7, 250), (400, 401)]
    links += [tuple(sorted(rng.sample(range(500, 700), 2))) for _ in range(110)]
    root = {i: i for pair in links for i in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    table = spark.createDataFrame(links, "low long, high long")
    found = {r.high: r.low for r in components(table).collect()}
    assert found == {i: r for i, r in root.items() if i != r}
