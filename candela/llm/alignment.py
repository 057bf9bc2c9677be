"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Every task encodes its texts with both tokenizers and merges the two token
sequences of all texts of a batch in lockstep.  One NumPy vector holds, for every
text at work, the next token of each side.  A step emits the link between the two
tokens, moves on the side whose token ends first (both where they end together,
which is a cut), and drops the texts that are done.  Long texts get several places
in the vector, so that no step works on a single text: wherever both sides end a
token near a multiple of ``STRIDE`` tokens, a new place begins.

How strong a link is depends on the whole corpus: in how many texts the pair of
tokens occurs linked.  Pairs are counted by Spark.  The counts of the most frequent
ones, up to a fixed number, are broadcast; those of all others are joined.

Null and empty texts have no tokens.  Neither have texts that a tokenizer doesn't
keep byte by byte, such as those with characters that it normalises.
"""

import os

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from candela.llm.common import stored, with_computed

STRIDE = 256
MAX_MODEL_BYTES = 64 << 20
# How many pairs have their counts broadcast, at 9 bytes each.
FREQUENT_PAIRS = 1_000_000
# A pair of token ids is one integer: the first id, then this many bits of the second.
SECOND_BITS = 15
SPACE = "▁"


def read_model(path: str) -> bytes:
    """A tokenizer file.  Its size is checked, since every task gets it."""
    with open(path, "rb") as file:
        raw = file.read(MAX_MODEL_BYTES + 1)
    if len(raw) > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is larger than {MAX_MODEL_BYTES} bytes")
    return raw


def byte_letters() -> dict[str, int]:
    """The letters that byte-level tokenizers write for bytes: printable ones stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Side:
    """One tokenizer: texts to ids, and ids to bytes."""

    def __init__(self, encode, pieces: list[bytes]):
        self.encode = encode
        self.pieces = pieces
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        # Each id as text, followed by a comma, a bar or a semicolon.
        self.names = np.array([[f"{i}{mark}" for i in range(len(pieces))] for mark in ",|;"], object)


def byte_level(model: bytes) -> Side:
    """A byte-level BPE tokenizer (JSON); it is given a space before each text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_str(model.decode())
    tokenizer.encode_special_tokens = True
    letters = byte_letters()
    vocabulary = sorted(tokenizer.get_vocab().items(), key=lambda item: item[1])
    pieces = [b""] * (vocabulary[-1][1] + 1)
    for token, i in vocabulary:
        pieces[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    return Side(lambda texts: [e.ids for e in tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)], pieces)


def piece_level(model: bytes) -> Side:
    """A sentencepiece tokenizer, which adds the space itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace(SPACE, " ").encode()
              for i, p in enumerate(map(processor.id_to_piece, range(processor.get_piece_size())))]
    return Side(lambda texts: processor.encode(texts, num_threads=1), pieces)


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_from: np.ndarray, b_from: np.ndarray,
             a_to: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge many pairs of token sequences at once.

    ``a_ends`` and ``b_ends`` are the end offsets of all tokens, one sequence after
    another; a place of the vector covers the tokens of A from ``a_from`` to before
    ``a_to``, and begins with the token ``b_from`` of B.  Returns the linked tokens of
    both sides and whether both end there, in the order of the tokens.
    """
    a, b, end = a_from.copy(), b_from.copy(), a_to
    links_a, links_b, cuts = [], [], []
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        links_a.append(a)
        links_b.append(b)
        cuts.append(a_end == b_end)
        a = a + (a_end <= b_end)
        b = b + (b_end <= a_end)
        open_places = a < end
        if not open_places.all():
            a, b, end = a[open_places], b[open_places], end[open_places]
    if not links_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    left, right, cut = map(np.concatenate, (links_a, links_b, cuts))
    order = np.lexsort((right, left))
    return left[order], right[order], cut[order]


def places(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, b_first: np.ndarray, a_count: np.ndarray):
    """Where lockstep merging begins and ends: at each text, and inside long ones where both sides end a token."""
    a_from, b_from = a_first[a_count > 0], b_first[a_count > 0]
    inner = np.arange(STRIDE, len(a_ends), STRIDE)
    # Offsets grow over the whole batch, so the same offset on both sides is the same place.
    other = np.searchsorted(b_ends, a_ends[inner - 1])
    shared = b_ends[np.minimum(other, len(b_ends) - 1)] == a_ends[inner - 1]
    a_from = np.concatenate([a_from, inner[shared]])
    b_from = np.concatenate([b_from, other[shared] + 1])
    a_from, index = np.unique(a_from, return_index=True)
    return a_from, b_from[index], np.append(a_from[1:], len(a_ends))


def align_texts(texts: list[str | None], left: Side, right: Side) -> tuple[list, ...]:
    """Per text: ids of both sides, groups as text, their number, and the links as pairs of ids."""
    given = [t or "" for t in texts]
    a_ids, b_ids = left.encode(given), right.encode(given)
    for i, text in enumerate(given):
        whole = b" " + text.encode()
        if not text or b"".join([left.pieces[t] for t in a_ids[i]]) != whole or b"".join([right.pieces[t] for t in b_ids[i]]) != whole:
            a_ids[i] = b_ids[i] = []
    a_count, b_count = np.array([len(x) for x in a_ids]), np.array([len(x) for x in b_ids])
    if not a_count.sum():
        return a_ids, b_ids, [""] * len(texts), [0] * len(texts), [[] for _ in texts]
    a_all, b_all = (np.concatenate([np.array(x, np.int64) for x in ids]) for ids in (a_ids, b_ids))
    a_ends, b_ends = np.cumsum(left.sizes[a_all]), np.cumsum(right.sizes[b_all])
    a_first, b_first = np.cumsum(a_count) - a_count, np.cumsum(b_count) - b_count
    a_at, b_at, cut = lockstep(a_ends, b_ends, *places(a_ends, b_ends, a_first, b_first, a_count))
    pairs = (a_all[a_at] << SECOND_BITS | b_all[b_at]).astype(np.int32)
    bounds = np.searchsorted(a_at, np.append(a_first, len(a_all)))
    # Which group each token is in, over the whole batch: one more after each token that ends where the other side does.
    a_last, b_last = np.zeros(len(a_all), bool), np.zeros(len(b_all), bool)
    a_last[a_at[cut]] = b_last[b_at[cut]] = True
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    # Tokens of A before those of B in each group, each with the mark that follows it.
    order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
    named = np.concatenate([left.names[a_last.astype(int), a_all], right.names[2 * b_last.astype(int), b_all]])[order].tolist()
    starts = np.append(a_first + b_first, len(named)).tolist()
    groups = ["".join(named[s:e])[:-1] for s, e in zip(starts[:-1], starts[1:])]
    groups_at = np.concatenate([[0], np.cumsum(a_last)])[np.append(a_first, len(a_all))]
    return a_ids, b_ids, groups, np.diff(groups_at).tolist(), [pairs[s:e] for s, e in zip(bounds[:-1], bounds[1:])]


def align(docs: DataFrame, byte_model: str, piece_model: str, text: str = "text") -> DataFrame:
    """``docs`` plus the tokens and links of every text, in order.

    ``a_ids`` and ``b_ids`` are the tokens of the byte-level and of the piece
    tokenizer.  ``groups`` lists the shortest stretches that both sides cover with
    whole tokens, as ``a1,a2|b1;a3|b2,b3``; ``n_groups`` is their number.  ``links``
    has one integer for every two tokens that share a byte (see ``SECOND_BITS``).
    """
    models = read_model(byte_model), read_model(piece_model)
    numbers = ArrayType(IntegerType())
    fields = [StructField("a_ids", numbers), StructField("b_ids", numbers), StructField("groups", StringType()),
              StructField("n_groups", LongType()), StructField("links", numbers)]

    def start():
        left, right = byte_level(models[0]), piece_level(models[1])
        if len(left.pieces) << SECOND_BITS > 1 << 31 or len(right.pieces) > 1 << SECOND_BITS:
            raise ValueError("the vocabularies are too large for pairs of 31 bits")
        return lambda texts: align_texts(texts, left, right)

    return with_computed(docs, text, fields, start)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): in how many rows of ``links`` each pair occurs, and whether no pair of the same first token has more."""
    counts = (aligned.select(F.explode(F.array_distinct("links")).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("first", F.shiftright("pair", SECOND_BITS)))
    highest = counts.groupBy("first").agg(F.max("n").alias("most"))  # one row per token of the vocabulary
    return counts.join(F.broadcast(highest), "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def frequent(counts: DataFrame, at_most: int) -> int:
    """The least count such that at most ``at_most`` pairs have it or more."""
    left = at_most
    sizes = counts.groupBy("n").agg(F.count(F.lit(1)).alias("pairs")).orderBy(F.col("n").desc())
    least = None
    for n, pairs in sizes.toLocalIterator():
        left -= pairs
        if left < 0:
            break
        least = n
    return least if least is not None else (1 << 62)


def with_link_strength(aligned: DataFrame, counts: DataFrame, key: str, at_most: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` without its links, plus ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts links whose pair is the most frequent of its first token, and
    ``count_sum`` adds up the counts of all links.  ``key`` names a column without
    nulls or repeated values; ``counts`` are the ``pair_counts``.
    """
    least = frequent(counts, at_most)
    table = counts.where(F.col("n") >= least).toArrow()
    order = np.argsort(table["pair"].to_numpy())
    known = aligned.sparkSession.sparkContext.broadcast(
        [np.ascontiguousarray(table[c].to_numpy()[order]) for c in ("pair", "n", "best")])
    schema = aligned.drop("links").schema.add("n_links", "long").add("n_best", "long").add("count_sum", "long").add(
        "rare", ArrayType(IntegerType()))

    def run(batches):
        pairs, n, best = known.value
        for batch in batches:
            links = batch.column("links")
            flat, offsets = links.flatten().to_numpy(), np.concatenate([[0], np.cumsum(links.value_lengths().fill_null(0).to_numpy())])
            at = np.minimum(np.searchsorted(pairs, flat), max(len(pairs) - 1, 0))
            found = pairs[at] == flat if len(pairs) else np.zeros(len(flat), bool)
            total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])
            counted = [np.where(found, x[at], 0) if len(pairs) else np.zeros(len(flat), np.int64) for x in (best, n)]
            rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(total(~found))]), pa.int32()), pa.array(flat[~found], pa.int32()))
            kept = [batch.column(c) for c in batch.schema.names if c != "links"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(np.diff(offsets)), *[pa.array(total(c)) for c in counted], rare], names=schema.names)

    summed = stored(aligned.mapInArrow(run, schema))
    rest = (summed.select(key, F.explode("rare").alias("pair")).join(counts.where(F.col("n") < least), "pair").groupBy(key)
            .agg(F.count_if("best").alias("_best"), F.sum("n").alias("_sum")))
    added = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    others = [c for c in summed.columns if c not in ("n_best", "count_sum", "rare")]
    return summed.join(rest, key, "left").select(*others, added("n_best", F.col("_best")), added("count_sum", F.col("_sum")))
