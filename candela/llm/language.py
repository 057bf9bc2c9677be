"""Language identification, words first.

Training counts, per language, every word of every text and every character n-gram
of those words.  Texts are read once: n-grams are counted from the distinct words.
The most frequent terms are sent to every task in packed arrays.  The others stay in a
table that the remaining words of the texts are joined to, so every count takes part,
however large the corpus.  A known word is scored by its log frequency in each language.  An
unknown word is scored by its longest known n-grams: those of four characters, or
of three if none of those is known, and so on down to single characters.  The
language with the largest sum over the whole text wins, and its posterior
probability is the score.

Words are runs of letters in lower case.  A text that is null or has no letters is
``und`` with score 0, and so is every text if nothing could be learned.
"""

from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from candela.llm.common import slices, stored, with_computed

GRAM = 4
# Terms of each size (words, and n-grams by length) that every task holds, at 8 bytes and 4 more per language.
MODEL_TERMS = 600_000
MEMO_WORDS = 300_000
UNKNOWN = "und"
WORDS = regex.compile(r"\p{L}+").findall


def grams(word: str, n: int) -> list[str]:
    """The n-grams of a word with marked ends."""
    word = f"<{word}>" if n > 1 else word
    return [word[i : i + n] for i in range(len(word) - n + 1)]


def count_words(docs: DataFrame, text: str, lang: str, langs: list[str]) -> DataFrame:
    """How often each word (``term``) occurs in each of ``langs`` (``n``), over whole texts.

    Every task adds up its own texts first, so the shuffle carries distinct words only.
    """
    place = {name: i for i, name in enumerate(langs)}

    def run(batches):
        counts = [Counter() for _ in langs]

        def table():
            rows = [(word, i, n) for i, tokens in enumerate(counts) for token, n in tokens.items() for word in WORDS(token)]
            columns = list(zip(*rows)) or [()] * 3
            for tokens in counts:
                tokens.clear()
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.int32(), pa.int64()))], names=["term", "lang", "n"])

        for batch in batches:
            for part in slices(batch, text):
                for content, language in zip(part.column(text).to_pylist(), part.column(lang).to_pylist()):
                    counts[place[language]].update((content or "").lower().split())
                if sum(map(len, counts)) > MEMO_WORDS:
                    yield table()
        yield table()

    found = docs.where(F.col(lang).isNotNull()).select(text, lang).mapInArrow(run, "term string, lang int, n long")
    return found.groupBy("term").agg(F.array(*[F.sum(F.when(F.col("lang") == i, F.col("n")).otherwise(0)) for i in range(len(langs))]).alias("n"))


def count_grams(words: DataFrame, langs: int) -> DataFrame:
    """How often each n-gram (``size`` n) occurs in each language, from the counts of distinct words."""
    def run(batches):
        for batch in batches:
            terms = batch.column("term").to_pylist()
            counts = batch.column("n").flatten().to_numpy().reshape(-1, langs)
            for size in range(1, GRAM + 1):
                number: dict[str, int] = {}
                parts = [[number.setdefault(gram, len(number)) for gram in grams(word, size)] for word in terms]
                sums = np.zeros((len(number), langs), np.int64)
                np.add.at(sums, [gram for part in parts for gram in part], np.repeat(counts, [len(part) for part in parts], axis=0))
                rows = pa.ListArray.from_arrays(np.arange(len(number) + 1, dtype=np.int32) * langs, sums.ravel())
                yield pa.RecordBatch.from_arrays([pa.array([size] * len(number), pa.int32()), pa.array(number, pa.string()), rows], names=["size", "term", "n"])

    found = words.mapInArrow(run, "size int, term string, n array<long>")
    return found.groupBy("size", "term").agg(F.array(*[F.sum(F.col("n")[i]) for i in range(langs)]).alias("n"))


def keys_of(terms: list[str]) -> np.ndarray:
    """The hash of each term, as Spark's ``xxhash64`` has it."""
    return np.array([xxhash.xxh64_intdigest(term.encode(), 42) for term in terms], np.uint64).view(np.int64)


class LanguageModel:
    """Log frequencies per language of the terms in memory, by the hash of the term; ``terms`` is the table of all, if there are more."""

    terms: DataFrame | None = None
    all_grams = True

    def __init__(self, langs: list[str], words: np.ndarray, held: pa.Table):
        self.langs = langs
        self.prior = np.log((words + 1) / (words + 1).sum()) if langs else words
        sizes, keys = held["size"].to_numpy(), held["key"].to_numpy()
        logs = np.concatenate([np.zeros(0, np.float32), *(chunk.flatten().to_numpy() for chunk in held["logs"].chunks)]).reshape(len(keys), len(langs))
        self.held = []
        for size in range(GRAM + 1):
            own = np.flatnonzero(sizes == size)
            own = own[np.argsort(keys[own])]
            self.held.append((keys[own], logs[own]))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "terms"}

    def look_up(self, size: int, terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which terms are in memory, and the log frequencies of each: zeros for the others."""
        keys, logs = self.held[size]
        result = np.zeros((len(terms), len(self.langs)))
        if not len(keys) or not terms:
            return np.zeros(len(terms), bool), result
        asked = keys_of(terms)
        at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
        known = keys[at] == asked
        result[known] = logs[at[known]]
        return known, result

    def unseen(self, word: str) -> np.ndarray:
        """The mean log frequencies of the longest known n-grams of a word."""
        for size in range(GRAM, 0, -1):
            known, logs = self.look_up(size, grams(word, size))
            if known.any():
                return logs[known].mean(0)
        return np.zeros(len(self.langs))


def held_levels(kinds: dict[int, int], limit: int) -> tuple[int, int]:
    """The lowest level of frequency that fits into ``limit`` terms, and how many thousandths of its terms do."""
    for level in sorted(kinds, reverse=True):
        if kinds[level] > limit:
            return level, limit * 1000 // kinds[level]
        limit -= kinds[level]
    return 0, 1000


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", model_terms: int = MODEL_TERMS) -> LanguageModel:
    """Learn from every document with a language.  About ``model_terms`` of the most frequent words, and as many n-grams of each size, are held in memory."""
    names = sorted(r[0] for r in docs.select(lang).where(F.col(lang).isNotNull()).distinct().collect())
    if not names:
        return LanguageModel([], np.zeros(0), pa.table({"size": pa.array([], pa.int32()), "key": pa.array([], pa.int64()), "logs": pa.array([], pa.list_(pa.float32()))}))
    words = stored(count_words(docs, text, lang, names))
    counts = words.select(F.lit(0).alias("size"), "term", "n").unionByName(stored(count_grams(words, len(names))))
    # Terms of about the same frequency share a level, so there are a few hundred levels at most.
    level = F.floor(4 * F.log2(F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b))).cast("int")
    sums = [F.sum(F.col("n")[i]).alias(f"n{i}") for i in range(len(names))]
    kinds: list[dict[int, int]] = [{} for _ in range(GRAM + 1)]
    totals = np.zeros((GRAM + 1, len(names)))
    for size, at, n, *per_lang in counts.groupBy("size", level.alias("level")).agg(F.count("*"), *sums).collect():
        kinds[size][at] = n
        totals[size] += per_lang

    learned = np.flatnonzero(totals[0]).tolist()
    whole = totals + 0.1 * np.array([[sum(by_level.values())] for by_level in kinds])
    pick = lambda values: F.array(*map(F.lit, values))[F.col("size")]
    logs = F.array(*[F.log((F.col("n")[i] + 0.1) / pick(whole[:, i].tolist())).cast("float") for i in learned])
    terms = counts.select("size", "term", logs.alias("logs"), level.alias("level"), F.xxhash64("term").alias("key"))
    lowest, share = zip(*(held_levels(by_level, model_terms) for by_level in kinds))
    fits = (F.col("level") > pick(lowest)) | ((F.col("level") == pick(lowest)) & (F.pmod("key", F.lit(1000)) < pick(share)))
    model = LanguageModel([names[i] for i in learned], totals[0, learned], terms.where(fits).select("size", "key", "logs").toArrow())
    complete = [sum(by_level.values()) <= model_terms for by_level in kinds]
    model.all_grams = all(complete[1:])
    if not all(complete):
        model.terms = terms.select("size", "term", "logs")
    return model


def rare_words(words: DataFrame, model: LanguageModel, shared) -> DataFrame:
    """Per distinct ``word`` its log frequencies (``logs``) from the table of all terms: its own, or the mean of its longest known n-grams."""
    own = model.terms.where("size = 0").select(F.col("term").alias("word"), F.col("logs").cast("array<double>").alias("logs"))
    found = stored(words.join(own, "word", "left"))
    unseen = found.where("logs is null").select("word")
    if model.all_grams:
        fields = [StructField("logs", ArrayType(DoubleType()))]
        return found.where("logs is not null").unionByName(
            with_computed(unseen, "word", fields, lambda: lambda texts: [[shared.value.unseen(word).tolist() for word in texts]]))
    parts = ArrayType(StructType([StructField("size", IntegerType()), StructField("term", StringType())]))
    cut = lambda: lambda texts: [[[(size, gram) for size in range(1, GRAM + 1) for gram in grams(word, size)] for word in texts]]
    means = F.array(*[F.avg(F.col("logs")[i]) for i in range(len(model.langs))])
    by_size = (with_computed(unseen, "word", [StructField("parts", parts)], cut).select("word", F.explode("parts").alias("part"))
               .select("word", "part.size", "part.term").join(model.terms.where("size > 0"), ["size", "term"]).groupBy("word", "size").agg(means.alias("logs")))
    return found.where("logs is not null").unionByName(by_size.groupBy("word").agg(F.max_by("logs", "size").alias("logs")))


def likely_language(logs: Column, langs: list[str], names: tuple[str, str]) -> list[Column]:
    """The language with the largest sum (of equal ones the first), and its probability; NULL sums give no language."""
    best = F.array_max(F.transform(logs, lambda x, i: F.struct(x.alias("sum"), (-i).alias("place"))))
    weight = F.aggregate(logs, F.lit(0.0), lambda total, x: total + F.exp(x - best["sum"]))
    return [F.coalesce(F.get(F.array(*map(F.lit, langs)), -best["place"]), F.lit(UNKNOWN)).alias(names[0]), F.coalesce(1 / weight, F.lit(0.0)).alias(names[1])]


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The columns of ``docs`` but the text, plus the most likely language of each text and its probability."""
    kept = [c for c in docs.columns if c not in (text, *names)]
    if not model.langs:
        return docs.select(*kept, F.lit(UNKNOWN).alias(names[0]), F.lit(0.0).alias(names[1]))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    whole = model.terms is None
    rest = ArrayType(StructType([StructField("word", StringType()), StructField("m", LongType())]))
    fields = [StructField("_logs", ArrayType(DoubleType())), StructField("_rest", rest)]

    def compute(texts):
        """Sums over the words in memory, and the other words.  Each distinct piece between white space is looked up once."""
        known = shared.value
        number: defaultdict[str, int] = defaultdict(count().__next__)
        places = [np.array([*map(number.__getitem__, (content or "").lower().split())], np.int64) for content in texts]
        pieces = [(i, word) for i, piece in enumerate(number) for word in WORDS(piece)]
        piece, words = np.array([i for i, _ in pieces], np.int64), [word for _, word in pieces]
        held, logs = known.look_up(0, words)
        if whole:
            for i in np.flatnonzero(~held).tolist():
                logs[i] = known.unseen(words[i])
        sums = np.stack([np.bincount(piece, logs[:, i], len(number)) for i in range(len(known.langs))], 1)
        has_words = np.bincount(piece, minlength=len(number)) > 0
        others: dict[int, list[str]] = {}
        if not whole:
            for i in np.flatnonzero(~held).tolist():
                others.setdefault(int(piece[i]), []).append(words[i])
        has_others = np.zeros(len(number), bool)
        has_others[list(others)] = True
        totals, rest = [], []
        for own in places:
            totals.append((known.prior + sums[own].sum(0)).tolist() if has_words[own].any() else None)
            rest.append(list(Counter(word for i in own[has_others[own]].tolist() for word in others[i]).items()))
        return totals, rest

    scored = with_computed(docs.select(*kept, text), text, fields, lambda: compute).drop(text)
    if whole:
        return scored.select(*kept, *likely_language(F.col("_logs"), model.langs, names))

    table = stored(scored.withColumn("_row", F.monotonically_increasing_id()))
    rare = table.select("_row", F.explode("_rest").alias("r")).select("_row", "r.word", "r.m")
    sums = F.array(*[F.sum(F.col("m") * F.col("logs")[i]) for i in range(len(model.langs))])
    more = rare.join(rare_words(rare.select("word").distinct(), model, shared), "word").groupBy("_row").agg(sums.alias("_more"))
    logs = F.when(F.col("_more").isNull(), F.col("_logs")).otherwise(F.zip_with("_logs", "_more", lambda a, b: a + b))
    summed = table.drop("_rest").join(more, "_row", "left").withColumn("_all", logs)
    return summed.select(*kept, *likely_language(F.col("_all"), model.langs, names))
