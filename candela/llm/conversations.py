"""Repair of chat logs: the cheapest edits that turn a conversation into a proper exchange of turns.

A proper conversation is empty, or has an optional system message followed by
pairs of a user and an assistant message.  Rows can be kept, given the role of
user or assistant, or deleted; empty user and assistant messages can be inserted.

Each conversation is hashed to one partition, sorted there by turn, and streamed
through one task.  The task carries, from row to row and from Arrow batch to
Arrow batch, the cheapest way to reach each of four states.  Per row it notes one
byte for each state, which tells how the state was reached.  The notes of long
conversations go to a scratch file of the task, as in a sort that spills, and
are read backwards once the conversation ends.  So memory doesn't grow with the
texts of a conversation, however long it is.

Rows with equal turns follow each other by role, then text; null turns come first.
Null roles and texts count as one space.  Empty tables give no rows.
"""

import hashlib
import tempfile
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# States by what came last: nothing, a system, a user or an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
# At most two insertions in a row can help: they lead to every state that has a next message.
EDITS = [INSERT * n + edit for n in range(3) for edit in (DELETE, KEEP, REROLE)]
ENDINGS = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
SPILL_BYTES = 16 << 20

SCHEMA = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


@lru_cache(maxsize=1024)
def steps(initial: str, must_go: bool, truncated: bool) -> list[list[tuple]]:
    """For each state after a row, the ways there: (state before, cost, number in EDITS, names of inserted roles, name of a new role)."""
    ways = [[] for _ in range(4)]
    for before in range(4):
        state, inserted = before, []
        for n in range(3):
            options = [(DELETE, state, DELETE_COST, None)]
            if not must_go:
                legal = {"u": USER, "a": ASSISTANT}.get(initial)
                if legal == NEXT[state]:
                    options.append((KEEP, legal, truncated * TRUNCATED_COST, None))
                if initial == "s" and state == START:
                    options.append((KEEP, SYSTEM, truncated * TRUNCATED_COST, None))
                options.append((REROLE, NEXT[state], REROLE_COST + truncated * TRUNCATED_COST, NAMES[NEXT[state]]))
            for edit, after, cost, role in options:
                ways[after].append((before, cost + n * INSERT_COST, EDITS.index(INSERT * n + edit), tuple(inserted), role))
            state = NEXT[state]
            inserted.append(NAMES[state])
    return ways


class Repair:
    """The cheapest edits of one conversation, found row by row."""

    def __init__(self):
        # Per state: cost, place among the states by audit text so far, digest of the repaired text.
        self.best = [(0, 0, None), None, None, None]
        self.notes, self.spilled = bytearray(), None
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.turns, self.first, self.last, self.initial = 0, None, None, None

    def add(self, turn, role: str, text: str, fault: str | None) -> None:
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in {"su", "ua", "au"}:
            self.counts["illegal"] += 1
        self.initial = initial
        if fault:
            self.counts[fault] += 1
        if turn is not None and turn != self.last:
            self.turns, self.last = self.turns + 1, turn
            self.first = turn if self.first is None else self.first
        found, note = [None] * 4, bytearray(4)
        for after, ways in enumerate(steps(initial, fault in ("blank", "duplicate"), fault == "truncated")):
            # No audit text so far is the beginning of another: each ends with what was done to the last row.
            # So the order of two texts is that of their beginnings, and then that of their last edits.
            options = [(self.best[b][0] + cost, self.best[b][1], EDITS[edit], b, edit, inserted, new_role)
                       for b, cost, edit, inserted, new_role in ways if self.best[b]]
            if options:
                found[after] = min(options, key=lambda o: o[:3])
                note[after] = found[after][3] << 4 | found[after][4]
        order = sorted((o[1], o[2], after) for after, o in enumerate(found) if o)
        place = {after: i for i, (*_, after) in enumerate(order)}
        self.best = [o and (o[0], place[after], self._digest(self.best[o[3]][2], o, role, text)) for after, o in enumerate(found)]
        self.notes += note
        if len(self.notes) >= SPILL_BYTES:
            self.spilled = self.spilled or tempfile.TemporaryFile()
            self.spilled.write(self.notes)
            self.notes = bytearray()

    @staticmethod
    def _digest(digest, option, role: str, text: str):
        *_, edit, inserted, new_role = option
        messages = [f"{name}:" for name in inserted]
        if not EDITS[edit].endswith(DELETE):
            messages.append(f"{new_role or role}:{text}")
        for message in messages:
            digest, lead = (digest.copy(), "\n") if digest else (hashlib.sha256(), "")
            digest.update(f"{lead}{message}".encode())
        return digest

    def _notes_backwards(self):
        yield self.notes
        if self.spilled:
            for start in range(self.spilled.tell() - SPILL_BYTES, -1, -SPILL_BYTES):
                self.spilled.seek(start)
                yield self.spilled.read(SPILL_BYTES)

    def result(self) -> tuple:
        # As before a row: the least cost, then the order of the texts so far, then what is added.
        cost, _, ending, state = min((b[0] + len(ENDINGS[s]) * INSERT_COST, b[1], ENDINGS[s], s)
                                     for s, b in enumerate(self.best) if b)
        digest = self.best[state][2]
        for name in [NAMES[USER], NAMES[ASSISTANT]][2 - len(ending):]:
            digest, lead = (digest.copy(), "\n") if digest else (hashlib.sha256(), "")
            digest.update(f"{lead}{name}:".encode())
        audit = [ending]
        for notes in self._notes_backwards():
            for at in range(len(notes) - 4, -1, -4):
                note = notes[at + state]
                audit.append(EDITS[note & 15])
                state = note >> 4
        if self.spilled:
            self.spilled.close()
        gaps = 0 if self.first is None else int(self.last - self.first + 1 - self.turns)
        return (gaps, *self.counts.values(), cost, "".join(reversed(audit)), (digest or hashlib.sha256()).hexdigest())


def repair(rows: DataFrame) -> DataFrame:
    """One row per conversation (``conv_id``) of ``rows`` (conv_id, turn, role, text): its faults and cheapest repair.

    ``blank``, ``duplicate`` and ``truncated`` count rows by their first fault: a
    text of white space, a role and text seen before, a last character other than
    ``.!?``.  Blank and repeated rows are always deleted; a truncated row that
    stays costs 1.  ``illegal`` counts neighbours whose roles can't follow each
    other, ``gaps`` the missing turn numbers.  ``audit`` has one letter per edit in
    order: Keep, Rerole, Delete, Insert; of equally cheap repairs the first by that
    text.  ``repaired_sha256`` identifies the repaired messages, ``role:text`` per line.
    """
    space = F.lit(" ")
    clean = rows.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    seen = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(F.col("turn").asc_nulls_first())
    # Java's $ would also match before a final line break, so the end is \z.
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("nth") > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    # One shuffle: rows of a conversation are together already when repeated ones are looked for and when they are sorted.
    sorted_rows = (clean.repartition("conv_id").withColumn("nth", F.row_number().over(seen)).withColumn("fault", fault)
                   .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "nth"))
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {SCHEMA}"
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches):
        current, open_repair = None, None
        for batch in batches:
            done = []
            turns = [None if pd.isna(t) else int(t) for t in batch["turn"]]
            for conv_id, turn, role, text, fault in zip(batch["conv_id"], turns, batch["role"], batch["text"], batch["fault"], strict=True):
                if open_repair is None or conv_id != current:
                    if open_repair:
                        done.append((current, *open_repair.result()))
                    current, open_repair = conv_id, Repair()
                open_repair.add(turn, role, text, fault if isinstance(fault, str) else None)
            if done:
                yield pd.DataFrame(done, columns=names)
        if open_repair:
            yield pd.DataFrame([(current, *open_repair.result())], columns=names)

    return sorted_rows.mapInPandas(run, schema)


def apply_repair(rows: DataFrame, repaired: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: (conv_id, position, role, text), from the edits that ``repair`` found."""
    space = F.lit(" ")
    clean = rows.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"), F.lit(None).cast("string").alias("audit"))
    plans = repaired.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"), F.lit(None).cast("string").alias("role"),
                            F.lit(None).cast("string").alias("text"), "audit")
    merged = plans.unionByName(clean).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "text")

    def run(batches):
        audit, at, state, position = "", 0, START, 0
        for batch in batches:
            out = []

            def put(conv_id, role, text):
                nonlocal state, position
                state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[:1]]
                out.append((conv_id, position, role, text))
                position += 1

            for conv_id, role, text, plan in zip(batch["conv_id"], batch["role"], batch["text"], batch["audit"], strict=True):
                if isinstance(plan, str):
                    audit, at, state, position = plan, 0, START, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit != DELETE:
                        put(conv_id, NAMES[NEXT[state]] if edit == REROLE else role, text)
                while at < len(audit) and audit[at] == INSERT:
                    put(conv_id, NAMES[NEXT[state]], "")
                    at += 1
            yield pd.DataFrame(out, columns=["conv_id", "position", "role", "text"])

    return merged.mapInPandas(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, position long, role string, text string")
