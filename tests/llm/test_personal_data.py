"""Personal data against the plain patterns, and revealing words.  All addresses and numbers are made up for the tests."""

import random
import re

from candela.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    """The patterns as written, with each kind's own test."""
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit() and c.isascii()]
            doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            if {"email": lambda: True, "ip": lambda: max(map(int, m[0].split("."))) <= 255,
                "card": lambda: 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": lambda: 9 <= len(digits) <= 15}[kind]():
                found.append((kind, *m.span()))
    return found


def test_entities_equal_the_plain_patterns():
    rng = random.Random(4)
    for letters in ("ab1@@..-% ", "0123456789.. ", "0123456789 -", "+0123456789 ().-", "a@.+1 -é"):
        for _ in range(6000):
            text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 30)))
            assert pd.entities(text) == plain(text), text
    assert pd.entities("card 4111 1111-1111 1111.") == [("card", 5, 24)]
    assert pd.entities("1" * 10_000 + ".1.1.1") == []
    assert pd.entities("a" * 300_000) == []


def corpus(spark):
    names = ["one", "two", "six", "ten", "red", "sky", "sea", "oak"]
    rows = [(i, f"{names[i % 8]} {names[i // 8]} Zebulon at +1 555 010 0199 {names[i % 5]} the", "x") for i in range(40)]
    rows += [(100 + i, f"the {names[i % 8]} {names[i // 40]} text {names[i % 7]}", "x") for i in range(300)]
    rows += [(900 + i, "copied Quentin at q@example.org the", "x") for i in range(50)]
    return spark.createDataFrame(rows + [(1000, None, "x"), (1001, "", "x"), (1001, "", "x")], "doc_id long, text string, spans string")


def test_words_that_reveal_an_entity(spark):
    terms = {r.term for r in pd.revealing_terms(corpus(spark)).collect()}
    assert terms == {"zebulon"}  # common words tell nothing, and copies of one text are one surrounding


def test_distance_within_a_document_does_not_matter(spark):
    # Made-up letters: the name stands at the head, the number at the foot, and the text between differs.
    filler = lambda i: " ".join(f"{'abcdefgh'[i % 8]}{'klmnopqr'[i // 8 % 8]}{'stuvwxyz'[j % 8]}" for j in range(60))
    letters = [(i, f"Zebulon writes {filler(i)} regards +1 555 010 0199") for i in range(20)]
    docs = spark.createDataFrame(letters + [(100 + i, f"writes {filler(i)} regards") for i in range(300)], "doc_id long, text string")
    assert {r.term for r in pd.revealing_terms(docs).collect()} == {"zebulon"}


def test_redaction(spark):
    docs = corpus(spark)
    clean = pd.redact(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    text = {r.doc_id: r.text for r in clean.collect()}
    assert text[0] == "one one [TERM] at [PHONE] one the"
    assert text[900] == "copied Quentin at [EMAIL] the"
    assert text[1000] is None and text[1001] == ""
    assert text[100] == "the one one text one"
    assert pd.redact(docs.limit(0)).count() == 0
