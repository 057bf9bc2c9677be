"""Benchmark decontamination with suffix arrays over the training documents.

The documents of a task form a shard.  Its words become numbers, and a suffix
array sorts the places where a benchmark text could start to match.  Every suffix
of every benchmark text is looked up in it by binary search.  Matches on the same
diagonal grow into the longest verbatim passages, with their places on both sides.
Documents are never split, and no match crosses from one document into the next.

Words are runs of ASCII digits, letters and any non-ASCII characters, with A-Z in
lower case.  A match has at least ``window`` words; a benchmark text with fewer
words has to occur whole.  Documents and items without words never match.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from candela.llm.common import LOWER, with_computed

WINDOW = 10
BLOCK_WORDS = 2_000_000
SHARD_BYTES = 8 << 20
# Every ASCII character that is no digit and no letter becomes a space.
TO_WORDS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in LOWER[:128]) + LOWER[128:]

PASSAGE = StructType([StructField("item_id", StringType()), StructField("item_word", LongType()),
                      StructField("doc_word", LongType()), StructField("n_words", LongType())])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TO_WORDS).split()


class Suffixes:
    """The suffixes of some benchmark texts, as rows of ``window`` word numbers from 1 up (0: past the text's end)."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.number, self.ids = {}, [item for item, _ in items]
        rows, self.source = [], []
        for i, (_, words) in enumerate(items):
            numbers = [self.number.setdefault(word, len(self.number) + 1) for word in words]
            for at in range(max(1, len(numbers) - window + 1) if numbers else 0):
                part = numbers[at : at + window]
                rows.append(part + [0] * (window - len(part)))
                self.source.append((i, at))
        self.rows = np.array(rows, np.int32).reshape(-1, window)
        self.length = (self.rows > 0).sum(1)
        self.source = np.array(self.source, np.int64).reshape(-1, 2)
        # Where a match can start: at the first word of a suffix, if the second fits as well.
        self.starts_alone = np.zeros(len(self.number) + 1, bool)
        self.starts_alone[self.rows[self.length == 1, 0]] = True
        self.pairs = np.zeros(1 << 22, bool)
        self.pairs[pair_slot(self.rows[self.length > 1, 0], self.rows[self.length > 1, 1])] = True


    def numbers(self, text: str | None) -> np.ndarray:
        """The words of a document as numbers; 0 for those that no benchmark text has."""
        number = self.number.get
        return np.array([number(word, 0) for word in words_of(text)], np.int32)


def pair_slot(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first.astype(np.int64) * 1_000_003 + second) & ((1 << 22) - 1)


def bound(array: np.ndarray, rows: np.ndarray, length: np.ndarray, after: bool) -> np.ndarray:
    """For each row, the first place in the sorted ``array`` not before it, or after all that start with it."""
    low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(array), np.int64)
    inside = np.arange(rows.shape[1]) < length[:, None]
    while (open_ := low < high).any():
        middle = (low + high) // 2
        seen = array[np.minimum(middle, len(array) - 1)]
        differs = (seen != rows) & inside
        column = differs.argmax(1)[:, None]
        smaller = np.take_along_axis(seen, column, 1)[:, 0] < np.take_along_axis(rows, column, 1)[:, 0]
        right = np.where(differs.any(1), smaller, after)
        low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def passages(shard: list[np.ndarray], suffixes: Suffixes) -> list[list[tuple[str | None, int, int, int]]]:
    """Per document of the shard, its longest verbatim matches as (item, word in the item, word in the document, words)."""
    found: list[list] = [[] for _ in shard]
    window = suffixes.rows.shape[1]
    starts = np.cumsum([0] + [len(words) + 1 for words in shard])
    text = np.zeros(starts[-1] + window, np.int32)
    for at, words in zip(starts.tolist(), shard):
        text[at : at + len(words)] = words
    fits = suffixes.starts_alone[text[:-1]] | suffixes.pairs[pair_slot(text[:-1], text[1:])]
    places = np.flatnonzero(fits & (text[:-1] > 0))
    places = places[places < starts[-1]]
    if not len(places) or not len(suffixes.rows):
        return found

    array = text[places[:, None] + np.arange(window)]
    order = np.lexsort(array.T[::-1])
    array, places = array[order], places[order]
    low = bound(array, suffixes.rows, suffixes.length, False)
    counts = bound(array, suffixes.rows, suffixes.length, True) - low
    suffix = np.repeat(np.arange(len(counts)), counts)
    if not len(suffix):
        return found
    place = places[np.arange(len(suffix)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)]
    item, at = suffixes.source[suffix].T

    # Neighbours on one diagonal (same item, same distance) join into one passage.
    order = np.lexsort((place, place - at, item))
    item, at, place, size = item[order], at[order], place[order], suffixes.length[suffix[order]]
    new = np.ones(len(item), bool)
    new[1:] = (item[1:] != item[:-1]) | (np.diff(place) != 1) | (np.diff(at) != 1)
    first = np.flatnonzero(new)
    runs = np.diff(np.append(first, len(item))) - 1 + size[first]
    doc = np.searchsorted(starts, place[first], "right") - 1
    for d, i, a, p, n in zip(doc.tolist(), item[first].tolist(), at[first].tolist(), (place[first] - starts[doc]).tolist(), runs.tolist()):
        found[d].append((suffixes.ids[i], a, p, n))
    return found


def blocks_of(benchmark: DataFrame, item_id: str, text: str, window: int):
    """The benchmark in blocks of bounded size, so that each can be broadcast however many there are."""
    items, total = [], 0
    for item, content in benchmark.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        words = words_of(content)
        items.append((item, words))
        total += len(words)
        if total >= BLOCK_WORDS:
            yield Suffixes(items, window)
            items, total = [], 0
    if items:
        yield Suffixes(items, window)


def match_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                    window: int = WINDOW, names: tuple[str, str] = ("n_words", "passages")) -> DataFrame:
    """``docs`` plus its number of words and its longest verbatim matches with benchmark texts, under ``names``."""
    fields = [StructField(names[0], LongType()), StructField(names[1], ArrayType(PASSAGE))]
    more = [fields[0], StructField("_more_passages", fields[1].dataType)]
    result = docs
    for number, suffixes in enumerate(blocks_of(benchmark, item_id, "text", window)):
        shared = docs.sparkSession.sparkContext.broadcast(suffixes)

        def start(shared=shared):
            def compute(texts):
                shard = [shared.value.numbers(x) for x in texts]
                return [len(words) for words in shard], passages(shard, shared.value)

            return compute

        result = with_computed(result, text, more if number else fields, start, SHARD_BYTES)
        if number:
            result = result.withColumn(names[1], F.concat(names[1], "_more_passages")).drop("_more_passages")
    if result is docs:
        result = with_computed(docs, text, fields, lambda: lambda texts: [[len(words_of(x)) for x in texts], [[]] * len(texts)])
    return result


def words_covered(passages):
    """How many words of a document lie in any of its passages (a column)."""
    def step(seen, p):
        end = p["doc_word"] + p["n_words"]
        new = F.greatest(F.lit(0).cast("long"), end - F.greatest(seen["upto"], p["doc_word"]))
        return F.struct(F.greatest(seen["upto"], end).alias("upto"), (seen["n"] + new).alias("n"))

    spans = F.array_sort(F.transform(passages, lambda p: F.struct(p["doc_word"].alias("doc_word"), p["n_words"].alias("n_words"))))
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, F.struct(zero.alias("upto"), zero.alias("n")), step, lambda seen: seen["n"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with their own columns."""
    names = ("_benchmark_words", "_benchmark_passages")
    return match_benchmark(docs, benchmark, names=names).where(F.size(names[1]) == 0).drop(*names)
