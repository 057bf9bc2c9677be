"""Byte-level BPE encoding and decoding by merge replay.

Each task treats its documents as a corpus.  It collects the distinct words (the
matches of the split pattern) that it has not met before and applies every merge
to large sets of them at once, in rank order.  An inverted index from merged pair to
positions leads straight to the places that a merge touches, and only their
neighbours are looked up again.  Documents are then put together from the ids of
their words.  Nothing is shuffled, so a frequent word or a hot source does no harm.

Null texts count as empty and get no ids.  Repeated rows are encoded each.
"""

import base64
import struct
from collections import defaultdict
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField

from candela.llm.common import with_computed

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_WORDS = 200_000
REPLAY_WORDS = 20_000
MAX_VOCABULARY_BYTES = 64 << 20
PACK = [struct.Struct(f"<{n}I").pack for n in range(64)]


def read_ranks(path: str) -> bytes:
    """The rank file as it is: one base64 token and its rank per line.  Its size is checked, since it is broadcast."""
    with open(path, "rb") as file:
        raw = file.read(MAX_VOCABULARY_BYTES + 1)
    if len(raw) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return raw


def parse_ranks(raw: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, raw.splitlines()) if token}


def pair_table(ranks: dict[bytes, int]) -> np.ndarray:
    """The rank of each pair of bytes, or -1."""
    table = np.full(1 << 16, -1, np.int32)
    for token, rank in ranks.items():
        if len(token) == 2:
            table[token[0] << 8 | token[1]] = rank
    return table


def places_of_pairs(text: bytes, starts: list[int], table: np.ndarray) -> dict[int, list[int]]:
    """Where each two-byte token of the vocabulary lies inside a word, by rank."""
    letters = np.frombuffer(text, np.uint8).astype(np.int32)
    found = table[letters[:-1] << 8 | letters[1:]]
    found[np.array(starts, int) - 1] = -1
    found[np.array(starts[1:] + [len(text)], int) - 2] = -1
    order = np.argsort(found, kind="stable")
    order = order[np.searchsorted(found[order], 0) :]
    rank, first = np.unique(found[order], return_index=True)
    return {r: at.tolist() for r, at in zip(rank.tolist(), np.split(order, first[1:]))}


def replay_merges(words: list[bytes], ranks: dict[bytes, int], table: np.ndarray) -> list[list[int]]:
    """The ids of each word, with every merge applied to all words in rank order.

    The words lie in one buffer, each followed by a stop.  ``after[i]`` is where
    the token that starts at ``i`` ends; it is 0 at stops and where no token
    starts.  A merge can make a pair of lower rank than its own.  That pair goes
    first, and the rest of the current merge waits, as when words are encoded singly.
    """
    if not words:
        return []
    rank_of = ranks.get
    text = b"\n" + b"\n".join(words) + b"\n"
    after = list(range(1, len(text) + 1))
    before = list(range(-1, len(text) - 1))
    starts, stop = [], 0
    after[0] = 0
    for word in words:
        starts.append(stop + 1)
        stop += len(word) + 1
        after[stop] = 0

    places = defaultdict(list, places_of_pairs(text, starts, table))
    size = {rank: 2 for rank in places}
    waiting = sorted(places)
    while waiting:
        rank = heappop(waiting)
        at, length = sorted(places.pop(rank)), size[rank]
        for done, i in enumerate(at, 1):
            middle = after[i]
            if not middle or after[middle] != i + length:
                continue
            end = after[i] = after[middle]
            after[middle] = 0
            before[end] = i
            for left in (before[i], i):
                right = after[left]
                if right and after[right]:
                    new = rank_of(text[left : after[right]])
                    if new is not None:
                        if new not in places:
                            heappush(waiting, new)
                            size[new] = after[right] - left
                        places[new].append(left)
            if waiting and waiting[0] < rank and done < len(at):
                if rank not in places:
                    heappush(waiting, rank)
                places[rank] += at[done:]
                break

    result = []
    for i in starts:
        ids = []
        while after[i]:
            ids.append(ranks[text[i : after[i]]])
            i = after[i]
        result.append(ids)
    return result


class Encoder:
    """Encodes lists of texts to packed little-endian 32-bit ids; keeps the ids of words met before."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.table = ranks, pair_table(ranks)
        self.memo, self.words = {}, regex.compile(PATTERN).findall

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        split = [self.words(text) if text else [] for text in texts]
        new = list({word for words in split for word in words} - self.memo.keys())
        if len(self.memo) + len(new) > MEMO_WORDS:
            self.memo = {word: self.memo[word] for words in split for word in words if word in self.memo}
        raw = [word.encode() for word in new]
        parts = [(word, piece) for word, piece in zip(new, raw) if piece not in self.ranks]
        ids = {word: [self.ranks[piece]] for word, piece in zip(new, raw) if piece in self.ranks}
        for i in range(0, len(parts), REPLAY_WORDS):
            some = parts[i : i + REPLAY_WORDS]
            ids.update(zip((word for word, _ in some), replay_merges([piece for _, piece in some], self.ranks, self.table)))
        self.memo.update((word, PACK[len(found)](*found) if len(found) < 64 else np.array(found, "<u4").tobytes()) for word, found in ids.items())
        return [b"".join([self.memo[word] for word in words]) for words in split]


@lru_cache(maxsize=1)
def encoder_for(raw: bytes) -> Encoder:
    """One encoder for all tasks of a worker process, so that later tasks know the words of earlier ones."""
    return Encoder(parse_ranks(raw))


def encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` plus ``ids`` (little-endian unsigned 32-bit integers, packed) and ``n_tokens``."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def start():
        encoder = encoder_for(ranks.value)

        def compute(texts):
            ids = encoder(texts)
            return ids, [len(x) // 4 for x in ids]

        return compute

    return with_computed(docs, text, [StructField("ids", BinaryType()), StructField("n_tokens", LongType())], start)


def decode(encoded: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """``encoded`` plus ``decoded``: the bytes that the packed ids stand for (null ids: none)."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def start():
        tokens = {rank: token for token, rank in parse_ranks(ranks.value).items()}
        return lambda packed: [[b"".join([tokens[i] for i in np.frombuffer(x or b"", "<u4").tolist()]) for x in packed]]

    return with_computed(encoded, ids, [StructField("decoded", BinaryType())], start)
