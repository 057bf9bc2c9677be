"""Near-duplicate detection: MinHash candidates, confirmed on the full sets, joined into components.

A document is the set of its distinct shingles of ``size`` words, ``SHINGLE`` by default.  Two documents are
linked if their sets have a Jaccard similarity of at least 0.8.

1. Documents with equal sets collapse into the one with the smallest id.
2. Each remaining set gets 240 minima of random hash functions, in 40 bands of 6.
   Two sets with a similarity of 0.8 share a band except in 5 of a million cases, more
   similar ones nearly always.
3. In each bucket of a band, every set is compared in full with one of them, the pivot:
   the one that meets most others in all its buckets, such as the original of many copies.
4. Where members stay outside the pivot's component, sets are compared that share one of
   their rarest shingles, as all linked ones do.  No link inside a bucket is lost, and
   most members of large groups of copies take one comparison each.
5. Components are found by alternating large-star and small-star.

Texts without words, and null texts, have an empty set and are linked with nothing.
Rows without an id are kept.  Repeated rows of one id count as one document.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from candela.llm.common import LOWER, limit_batches, slices, small, stored, with_computed
from candela.llm.components import components

SHINGLE = 5
BANDS, ROWS = 40, 6
MEMO_WORDS = 100_000
FACTORS, SHIFTS = np.random.default_rng(7).integers(0, 1 << 32, (2, BANDS * ROWS, 1), np.uint32)
FACTORS |= np.uint32(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a limit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


HASHES = WordHashes()


def shingles(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; a text with fewer words is one shingle."""
    words = (text or "").encode().translate(LOWER).split()
    hashes = np.array([HASHES[word] for word in words], np.uint64)
    size = min(size, len(words))
    if not size:
        return hashes
    found = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        found = (found ^ (found >> np.uint64(29))) * MIX + hashes[i : i + len(found)]
    found *= MIX
    return np.unique(found ^ (found >> np.uint64(32)))


def minima(items: np.ndarray) -> np.ndarray:
    """The smallest value of each random hash function over a set."""
    items = (items >> np.uint64(16)).astype(np.uint32)
    parts = [(FACTORS * items[i : i + 2048] + SHIFTS).min(1) for i in range(0, len(items), 2048)]
    return np.min(parts, axis=0)


def bands(items: np.ndarray) -> list[int]:
    """One 64-bit key per band of minima; the number of the band is part of the key."""
    if not len(items):
        return []
    rows = minima(items).astype(np.uint64).reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in rows.T:
        keys = (keys ^ (keys >> np.uint64(31))) * MIX + column
    return (keys * MIX).view(np.int64).tolist()


def signatures(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Per document its set's size, a digest of the whole set and its band keys."""
    fields = [StructField("n", LongType()), StructField("digest", BinaryType()), StructField("bands", ArrayType(LongType()))]

    def compute(texts):
        sets = [shingles(x, size) for x in texts]
        return [len(x) for x in sets], [xxhash.xxh3_128_digest(x.tobytes()) for x in sets], [bands(x) for x in sets]

    return with_computed(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "text", fields, lambda: compute).drop("text")


def compare(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Pairs (``pivot``, ``id``) with their exact similarity: sizes of the sets' intersection and union."""
    limit_batches(pairs.sparkSession)
    involved = small(stored(pairs.select("id").union(pairs.select("pivot")).distinct()))
    texts = texts.join(involved, "id", "left_semi")
    both = (pairs.join(texts, "id").withColumnRenamed("text", "text_1")
            .join(texts.select(F.col("id").alias("pivot"), F.col("text").alias("text_2")), "pivot"))

    def run(batches):
        last, pivot = None, None
        for batch in batches:
            for part in slices(batch, "text_1"):
                shared, union = [], []
                for one, two in zip(part.column("text_1").to_pylist(), part.column("text_2").to_pylist()):
                    if two != last:
                        last, pivot = two, shingles(two, size)
                    items = shingles(one, size)
                    shared.append(len(np.intersect1d(items, pivot, assume_unique=True)))
                    union.append(len(items) + len(pivot) - shared[-1])
                yield pa.RecordBatch.from_arrays([part.column("pivot"), part.column("id"), pa.array(shared, pa.int64()), pa.array(union, pa.int64())],
                                                 names=["pivot", "id", "shared", "together"])

    return both.select("pivot", "id", "text_1", "text_2").mapInArrow(run, "pivot long, id long, shared long, together long")


LINKED = "100 * shared >= 80 * together"


def as_links(pairs: DataFrame) -> DataFrame:
    return pairs.where(LINKED).select(F.greatest("pivot", "id").alias("high"), F.least("pivot", "id").alias("low"))


def remaining_pairs(members: DataFrame, compared: DataFrame, roots: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Pairs in different components that could still be linked, among the members of buckets that their pivot didn't join.

    The shingles of each set are put in order, those that fewest of these sets have
    first.  A linked pair has so much in common that it shares a shingle near the
    start: among the first ninth of the smaller set and the first fifth of the
    larger one.  So sets meet at rare shingles only, not at those of a whole group.
    """
    root = lambda name: roots.select(F.col("high").alias(name), F.col("low").alias(f"{name}_root"))
    known = stored(members.join(root("id"), "id", "left").join(root("pivot"), "pivot", "left")
                   .select("band", "id", "n", F.coalesce("id_root", "id").alias("root"), F.coalesce("pivot_root", "pivot").alias("pivot_root")))
    split = known.groupBy("band").agg(F.count("*").alias("size"), F.max(F.col("root") != F.col("pivot_root")).alias("outside")).where("outside and size > 1")
    known = stored(known.join(split.select("band"), "band", "left_semi").select("id", "n", "root").distinct())
    chosen = texts.join(small(known.select("id")), "id", "left_semi")
    sets = with_computed(chosen, "text", [StructField("items", ArrayType(LongType()))], lambda: lambda texts: [[shingles(x, size).view(np.int64) for x in texts]])
    items = stored(sets.select("id", F.explode("items").alias("item")))
    held = items.groupBy("item").agg(F.count("*").alias("held")).where("held > 1")
    # Shingles of one set only come first; they are counted, but lead to no other set.
    shared = stored(items.join(held, "item").join(known, "id").select("id", "n", "root", "item", "held"))
    rarest = Window.partitionBy("id").orderBy("held", "item")
    place = F.row_number().over(rarest) + F.col("n") - F.count("*").over(Window.partitionBy("id"))
    early = stored(shared.withColumn("place", place).where("place <= n - ceil(0.8 * n) + 1").drop("held"))
    larger = early.select("item", *[F.col(c).alias(f"{c}_2") for c in ("id", "n", "root", "place")])
    return (early.where("place <= n - ceil(8 * n / 9) + 1").join(larger, "item")
            .where("root != root_2 and n <= n_2 and 10 * n >= 8 * n_2")
            # Of n + n_2 shingles, linked sets share four ninths; the first shared one leaves room for the others behind it.
            .where("place <= n - ceil(4 * (n + n_2) / 9) + 1 and place_2 <= n_2 - ceil(4 * (n + n_2) / 9) + 1")
            .select(F.least("id", "id_2").alias("pivot"), F.greatest("id", "id_2").alias("id")).distinct()
            .join(compared.select("pivot", "id"), ["pivot", "id"], "left_anti")
            .join(compared.select(F.col("id").alias("pivot"), F.col("pivot").alias("id")), ["pivot", "id"], "left_anti"))


def groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE) -> DataFrame:
    """Per document (``id``): ``n`` distinct shingles and ``component``, the smallest id that links lead to."""
    docs = docs.where(F.col(key).isNotNull())
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(signatures(texts, "id", "text", size).dropDuplicates(["id"]))
    equal = stored(signed.where("n > 0").groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    marked = stored(signed.join(equal, "digest", "left").withColumn("first", F.coalesce("first", "id"))
                    .select("id", "n", "first", F.when(F.col("first") == F.col("id"), F.col("bands")).alias("bands")))

    members = marked.select("id", "n", F.explode("bands").alias("band"))
    sizes = stored(members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"))
    members = stored(members.join(sizes, "band"))
    central = stored(members.groupBy("id").agg(F.sum("size").alias("met")))
    pivots = stored(members.join(central, "id").groupBy("band").agg(F.max(F.struct("met", (-F.col("id")).alias("id"))).alias("top"))
                    .select("band", (-F.col("top.id")).alias("pivot")))
    members = stored(members.drop("size").join(pivots, "band").where("id != pivot"))
    compared = stored(compare(members.select("pivot", "id").distinct(), texts, size))
    roots = components(as_links(compared))
    more = stored(remaining_pairs(members, compared, roots, texts, size))
    roots = components(roots.unionByName(as_links(compare(more, texts, size))))
    return (marked.join(roots.select(F.col("high").alias("first"), F.col("low").alias("root")), "first", "left")
            .select("id", "n", F.coalesce("root", "first").alias("component")))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE) -> DataFrame:
    """The documents without the copies of earlier ones, with their own columns: of each component, the smallest id stays."""
    copies = stored(groups(docs, key, text, size).where("id != component").select(F.col("id").alias(key)))
    return docs.join(small(copies), key, "left_anti").select(docs.columns)
