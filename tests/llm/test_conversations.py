"""Conversation repair against a search through all edits, on made-up chats."""

import hashlib
import heapq
import random
import re

from candela.llm import conversations
from candela.llm.conversations import apply_repair, repair

SCHEMA = "conv_id long, turn int, role string, text string, audit string"
DONE = re.compile(r"(s?(ua)+)?\Z")
BEGUN = re.compile(r"(s?(ua)*u?)?\Z")


def _faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def _cheapest(rows):
    """The first of the cheapest edits, by trying all in order of cost and audit text."""
    faults = _faults(rows)
    queue = [(0, "", 0, ())]
    while queue:
        cost, audit, i, messages = heapq.heappop(queue)
        roles = "".join(m[0][:1] for m in messages)
        if i == len(rows) and DONE.match(roles):
            return cost, audit, "\n".join(":".join(m) for m in messages)
        if not BEGUN.match(roles):
            continue
        for name in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", i, (*messages, (name, ""))))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, messages))
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                heapq.heappush(queue, (cost + extra, audit + "K", i + 1, (*messages, (role, text))))
                for name in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + extra, audit + "R", i + 1, (*messages, (name, text))))
    raise AssertionError("no repair")


def _made_up(seed):
    """Short chats with every kind of fault, some with repeated turn numbers."""
    rnd = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", " "]
    texts = ["Yes.", "No!", "cut off", "Why? \n", " ", "", "é.", "Well.\u00a0"]
    return {c: [(i // 2 if c % 3 == 0 else 2 * i, rnd.choice(roles), rnd.choice(texts)) for i in range(rnd.randrange(1, 7))]
            for c in range(80)}


def _ordered(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


def test_repairs_equal_an_exhaustive_search(spark):
    chats = _made_up(1)
    chats[99] = [(None, "user", "Hi."), (None, "user", "Hi."), (4, "assistant", "Hello."), (7, "assistant", "Hello.")]
    chats[98] = [(0, "user", "cut off"), (0, "user", "cut off"), (1, "assistant", "Yes.")]
    df = spark.createDataFrame([(c, *r, "an own column") for c, rows in chats.items() for r in rows], SCHEMA)
    found = repair(df)
    got = {r["conv_id"]: r for r in found.collect()}
    assert set(got) == set(chats)
    messages = {}
    for r in apply_repair(df, found).orderBy("conv_id", "position").collect():
        messages.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for c, rows in chats.items():
        rows = _ordered(rows)
        cost, audit, text = _cheapest(rows)
        assert (got[c]["cost"], got[c]["audit"]) == (cost, audit), rows
        assert got[c]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert "\n".join(messages.get(c, [])) == text
        faults, initials = _faults(rows), "".join(r[1][:1] for r in rows)
        assert [got[c][k] for k in ("blank", "duplicate", "truncated")] == [faults.count(k) for k in ("blank", "duplicate", "truncated")]
        assert got[c]["illegal"] == sum(initials[i:i + 2] not in {"su", "ua", "au"} for i in range(len(rows) - 1))
    assert got[99]["gaps"] == 2


def test_state_is_carried_through_batches_and_spilled_notes(spark, monkeypatch):
    rows = [(1, i, "user" if i % 3 else "assistant", f"{i}.") for i in range(5000)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    whole = repair(df).first()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert repair(df).first() == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    one = conversations.Repair()
    monkeypatch.setattr(conversations, "SPILL_BYTES", 64)
    for _, turn, role, text in rows:
        one.add(turn, role, text, None)
    assert one.result() == tuple(whole)[1:]


def test_null_values_and_empty_tables(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = spark.createDataFrame([(1, None, None, None), (2, None, None, "Fine."), (2, 3, "assistant", "Yes.")], schema)
    got = {r["conv_id"]: (r["cost"], r["audit"], r["gaps"]) for r in repair(rows).collect()}
    assert got == {1: (3, "D", 0), 2: (2, "RK", 0)}
    assert repair(rows.limit(0)).count() == 0
