"""Document log-likelihoods from a gated recurrent language model.

Every word of the training texts is counted.  The most frequent ones get outputs of
their own, in classes of equal size: a word's probability is that of its class times
that of the word within it, so one step looks at two short lists and not at the whole
vocabulary.  All other words share one output, and split its probability by their
counts; a word that training never saw counts a tenth.  So the model gives every text
a proper probability, however rare its words.

The network is written in numpy.  Training reads every word of every text, once per
round.  The texts become chunks of symbols, and replicas train on separate chunks, by
backpropagation through ``WINDOW`` words with the state carried from one window to the
next.  Their number grows with the corpus, and each holds a few chunks at a time.  After
each round their weights are averaged, by how many words each has read.  Scoring
carries the state through the whole of each document.

A text without words, or a null one, consists of its end only.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from candela.llm.common import LOWER, slices, stored, with_computed

END = b"\n"
CLASSES = 48
HIDDEN = 24
WINDOW = 16
STREAMS = 256
TOGETHER = 512
CHUNK_WORDS = 1 << 18
REPLICAS = 6
REPLICA_WORDS = 5_000_000
BLOCK = 4096
ROUNDS = 2
HEAD = 100_000
MEMO_COUNTS = 400_000
SCORE_BYTES = 16 << 20


def words_of(text: str | None) -> list[bytes]:
    return [*(text or "").encode().translate(LOWER).split(), END]


def word_key(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - 2**63


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """How often each word occurs in all texts; every task adds up its own first."""
    def run(batches):
        table = lambda counts: pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(map(word_key, counts), pa.int64()), pa.array(counts.values(), pa.int64())], names=["word", "key", "c"])
        counts = Counter()
        for batch in batches:
            for part in slices(batch, text):
                for content in part.column(text).to_pylist():
                    counts.update(words_of(content))
                if len(counts) > MEMO_COUNTS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return docs.select(text).mapInArrow(run, "word binary, key long, c long").groupBy("word", "key").agg(F.sum("c").alias("c"))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """A gated recurrent layer and a class-factored output over ``CLASSES`` squared symbols."""

    def __init__(self, counts: np.ndarray):
        """Starts as a unigram model: the output biases are the log frequencies of the symbols."""
        rng, symbols = np.random.default_rng(1), CLASSES**2
        mass = np.maximum(np.pad(counts.astype(float), (0, symbols - len(counts))), 1e-3).reshape(CLASSES, CLASSES)
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.weights = {
            "input": small(symbols, 3 * HIDDEN), "state": small(HIDDEN, 3 * HIDDEN),
            "class": small(HIDDEN, CLASSES) * 0, "class_bias": np.log(mass.sum(1) / mass.sum()).astype(np.float32),
            "word": small(CLASSES, HIDDEN, CLASSES) * 0, "word_bias": np.log(mass / mass.sum(1, keepdims=True)).astype(np.float32),
        }

    def step(self, state: np.ndarray, given: np.ndarray):
        """The next state from what the symbols bring in, and what backpropagation needs of it; each stream is a column."""
        mixed = self.weights["state"].T @ state
        gates = sigmoid(given[: 2 * HIDDEN] + mixed[: 2 * HIDDEN])
        reset, keep, mixed = gates[:HIDDEN], gates[HIDDEN:], mixed[2 * HIDDEN :]
        new = np.tanh(given[2 * HIDDEN :] + reset * mixed)
        return new + keep * (state - new), (reset, keep, new, mixed)

    def outputs(self, states: np.ndarray, targets: np.ndarray, gradients: dict | None = None):
        """Log probabilities of the targets, one per column of ``states``.

        With ``gradients``, also adds to them and returns the gradient of the states.
        """
        w = self.weights
        group, place = np.divmod(targets, CLASSES)
        order, columns = np.argsort(group, kind="stable"), np.arange(len(targets))
        group, place, states = group[order], place[order], states[:, order]
        ends = np.searchsorted(group, np.arange(CLASSES + 1)).tolist()
        members = [(g, slice(*ends[g : g + 2])) for g in range(CLASSES) if ends[g] < ends[g + 1]]

        def pick(p, at):
            p -= p.max(0)
            np.exp(p, out=p)
            p /= p.sum(0)
            logs = np.log(p[at, columns] + 1e-30)
            p[at, columns] -= 1
            return logs

        classes = w["class"].T @ states + w["class_bias"][:, None]
        inner = np.empty_like(classes)
        for g, at in members:
            np.add(w["word"][g].T @ states[:, at], w["word_bias"][g][:, None], out=inner[:, at])
        logs, back = np.empty(len(targets), classes.dtype), None
        logs[order] = pick(classes, group) + pick(inner, place)
        if gradients is not None:
            gradients["class"] += states @ classes.T
            gradients["class_bias"] += classes.sum(1)
            found, back = w["class"] @ classes, np.empty_like(states)
            for g, at in members:
                gradients["word"][g] += states[:, at] @ inner[:, at].T
                gradients["word_bias"][g] += inner[:, at].sum(1)
                found[:, at] += w["word"][g] @ inner[:, at]
            back[:, order] = found
        return logs, back

    def gradients(self, state: np.ndarray, before: np.ndarray, targets: np.ndarray):
        """Backpropagation through one window (time by stream): loss, gradients, and the state to carry on."""
        w, total = self.weights, {k: np.zeros_like(v) for k, v in self.weights.items()}
        given = np.ascontiguousarray(w["input"][before].transpose(0, 2, 1))
        alive = (before != 0).astype(given.dtype)  # symbol 0 ends a document, and the next starts afresh
        states, saved = [state.T], []
        for t in range(len(before)):
            new, kept = self.step(states[-1], given[t])
            states.append(new * alive[t])
            saved.append(kept)
        logs, back = self.outputs(np.concatenate(states[1:], 1), targets.ravel(), total)
        back, carried = back.reshape(HIDDEN, *before.shape), 0
        inputs = np.empty((*before.shape, 3 * HIDDEN), given.dtype)
        for t in range(len(before) - 1, -1, -1):
            old, (reset, keep, new, mixed) = states[t], saved[t]
            grad = (back[:, t] + carried) * alive[t]
            kept = grad * keep
            d_new = (grad - kept) * (1 - new * new)
            d_keep = kept * (1 - keep) * (old - new)
            d_mixed = d_new * reset
            change = np.concatenate([d_mixed * mixed * (1 - reset), d_keep, d_new])
            inputs[t] = change.T
            change[2 * HIDDEN :] = d_mixed
            total["state"] += old @ change.T
            carried = kept + w["state"] @ change
        order = np.argsort(before, axis=None, kind="stable")
        present, first = np.unique(before.ravel()[order], return_index=True)
        total["input"][present] = np.add.reduceat(inputs.reshape(-1, 3 * HIDDEN)[order], first)
        return -logs.sum(), total, states[-1].T

    def adjust(self, name: str, gradient: np.ndarray, mean: np.ndarray, square: np.ndarray, turn: int, rate: float, words: int) -> None:
        """One step of Adam.  All of it happens in place, since it goes over every weight for each window."""
        gradient *= 0.1 / words
        mean *= 0.9
        mean += gradient
        gradient *= gradient
        square *= 0.99
        square += gradient  # a hundredth of the squared mean gradient: 0.1 squared
        np.sqrt(square, out=gradient)
        gradient *= (1 - 0.99**turn) ** -0.5
        gradient += 1e-6
        np.divide(mean, gradient, out=gradient)
        gradient *= rate / (1 - 0.9**turn)
        self.weights[name] -= gradient

    def train(self, chunks, rate: float = 0.01) -> int:
        """One pass over chunks of symbols, each cut into parallel streams, with Adam; returns how many words were predicted."""
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        turn = words = 0
        for symbols in chunks:
            count = len(symbols) - 1
            streams = max(1, min(STREAMS, int(count**0.5) // 2))  # small chunks have fewer, so that the weights change often enough
            length, longer = divmod(count, streams)
            # The first streams are longer by one word, if the words don't divide evenly.
            starts = np.arange(streams) * length + np.minimum(np.arange(streams), longer)
            state = np.zeros((streams, HIDDEN), np.float32)
            windows = [(at, min(WINDOW, length - at), streams) for at in range(0, length, WINDOW)] + [(length, 1, longer)] * (longer > 0)
            for turn, (at, size, wide) in enumerate(windows, turn + 1):
                places = starts[:wide] + np.arange(at, at + size)[:, None]
                _, gradients, state = self.gradients(state[:wide], symbols[places], symbols[places + 1])
                for name, gradient in gradients.items():
                    self.adjust(name, gradient, mean[name], square[name], turn, rate, streams * WINDOW)
            words += count
        return words

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log probability of each text of symbols, with the state carried from its start to its end."""
        order, result = sorted(range(len(texts)), key=lambda i: -len(texts[i])), np.zeros(len(texts))
        for first in range(0, len(texts), TOGETHER):
            some = order[first : first + TOGETHER]
            result[some] = self.score_together([texts[i] for i in some])
        return result

    def score_together(self, texts: list[np.ndarray]) -> np.ndarray:
        """``score`` for texts in order of length, the longest first."""
        lengths = np.array([len(text) for text in texts])
        table = np.zeros((int(lengths.max(initial=0)), len(texts)), np.uint16)
        for column, text in enumerate(texts):
            table[: len(text), column] = text
        total, state = np.zeros(len(texts)), np.zeros((HIDDEN, len(texts)), np.float32)
        active = np.searchsorted(-lengths, -np.arange(len(table)), "left").tolist()
        start = 0
        while start < len(table):
            end, size = start, 0
            states = []
            while end < len(table) and size < BLOCK:
                n = active[end]
                states.append(state[:, :n])
                size += n
                state = self.step(states[-1], np.ascontiguousarray(self.weights["input"][table[end, :n]].T))[0]
                end += 1
            columns = np.concatenate([np.arange(s.shape[1]) for s in states])
            targets = np.concatenate([table[start + i, : s.shape[1]] for i, s in enumerate(states)])
            total += np.bincount(columns, self.outputs(np.concatenate(states, 1), targets)[0], len(texts))
            start = end
        return total


def chunks_of(docs: DataFrame, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """All texts as symbols, packed into chunks of whole texts; each chunk starts with the end of a text."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches):
        number, held, size = shared.value.get, [], 0
        table = lambda: pa.RecordBatch.from_arrays([pa.array([np.concatenate([np.zeros(1, np.uint16), *held]).tobytes()], pa.binary())], names=["symbols"])
        for batch in batches:
            for part in slices(batch, text):
                for content in part.column(text).to_pylist():
                    held.append(np.array([number(word, 1) for word in words_of(content)], np.uint16))
                    size += len(held[-1])
                    if size >= CHUNK_WORDS:
                        yield table()
                        held, size = [], 0
        if held:
            yield table()

    return docs.select(text).mapInArrow(run, "symbols binary")


def averaged(replicas: DataFrame) -> DataFrame:
    """The mean of each block of weights over all replicas, by the words that each has read."""
    def run(batches):
        sums, words = {}, Counter()
        for batch in batches:
            for block, n, values in zip(*(column.to_pylist() for column in batch.columns)):
                sums[block] = sums.get(block, 0) + n * np.frombuffer(values, np.float32).astype(float)
                words[block] += n
        means = [(total / words[block]).astype(np.float32).tobytes() for block, total in sums.items()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int64()), pa.array(means, pa.binary())], names=["block", "weights"])

    return replicas.repartition("block").mapInArrow(run, "block long, weights binary")


def train(docs: DataFrame, text: str, numbers: dict[bytes, int], counts: np.ndarray) -> Network:
    """Fit replicas on separate chunks of all documents and average their weights, ``ROUNDS`` times."""
    context = docs.sparkSession.sparkContext
    chunks, network = stored(chunks_of(docs, text, numbers)), Network(counts)
    replicas = max(REPLICAS, int(counts.sum()) // REPLICA_WORDS)
    for _ in range(ROUNDS):
        shared = context.broadcast(network)

        def run(batches, shared=shared):
            own = shared.value
            words = own.train(np.frombuffer(x.as_buffer(), np.uint16) for batch in batches for x in batch.column("symbols"))
            if words:
                flat = np.concatenate([own.weights[k].ravel() for k in sorted(own.weights)])
                blocks = [flat[at : at + BLOCK].tobytes() for at in range(0, len(flat), BLOCK)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int64()), pa.array([words] * len(blocks), pa.int64()), pa.array(blocks, pa.binary())],
                                                 names=["block", "words", "weights"])

        # The network's fixed size comes back, however many replicas there are.
        found = averaged(chunks.repartition(replicas).mapInArrow(run, "block long, words long, weights binary")).collect()
        if found:
            flat, at = np.concatenate([np.frombuffer(row.weights, np.float32) for row in sorted(found)]), 0
            for name in sorted(network.weights):
                shape = network.weights[name].shape
                network.weights[name] = flat[at : at + network.weights[name].size].reshape(shape)
                at += network.weights[name].size
    return network


def score(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: key, ``n_tokens``, ``n_known``, ``train_tokens``, and log10 probabilities of the text from
    word frequencies alone (``base_score``) and from the network (``score``)."""
    words = stored(count_words(training, text))
    n, v = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    head = words.orderBy(F.desc("c"), "key").limit(HEAD).select("word", "key", "c").collect()
    known = {bytes(row.word): row.c for row in head}
    frequent = [word for word in known if word != END][: CLASSES**2 - 2]
    # Symbol 0 is the end of a text, symbol 1 any word without a symbol of its own.
    numbers = {END: 0} | {word: i for i, word in enumerate(frequent, 2)}
    own = [known.get(END, 0), *(known[word] for word in frequent)]
    rare = n - sum(own)
    network = train(training, text, numbers, np.array([own[0] + 0.1, rare + 0.1, *own[1:]]))
    total, rare_total = n + 0.1 * (v + 1), rare + 0.1 * (v + 1 - len(frequent))
    shared = docs.sparkSession.sparkContext.broadcast((known, numbers, network))
    fields = [StructField("n_tokens", LongType()), StructField("_known", LongType()), StructField("_base", DoubleType()), StructField("_score", DoubleType()),
              StructField("_rest", ArrayType(StructType([StructField("key", LongType()), StructField("m", LongType())])))]

    def start():
        known, numbers, network = shared.value
        symbol = numbers.get

        def compute(texts):
            symbols, rows = [], []
            for content in texts:
                words = words_of(content)
                symbols.append(np.array([symbol(word, 1) for word in words], np.int32))
                counts = Counter(words)
                base = model = seen = 0
                rest = []
                for word, m in counts.items():
                    c = known.get(word)
                    if c is None:
                        rest.append((word_key(word), m))
                        continue
                    seen += m
                    log = m * np.log10((c + 0.1) / total)
                    base += log
                    if word not in numbers:
                        model += log
                rows.append((len(words), seen, float(base), float(model), rest))
            logs = network.score(symbols) / np.log(10)
            share = [np.log10(total / rare_total) * int((s == 1).sum()) for s in symbols]
            columns = list(zip(*rows))
            return columns[0], columns[1], columns[2], [float(a + b + c) for a, b, c in zip(logs, columns[3], share)], columns[4]

        return compute

    table = docs.select(key, text).withColumn("_row", F.monotonically_increasing_id())
    scored = stored(with_computed(table, text, fields, start, SCORE_BYTES).drop(text))
    # The counts of rarer words are joined; no such word is in many documents.
    rest = (scored.select("_row", F.explode("_rest").alias("r")).select("_row", "r.key", "r.m").join(words.select("key", "c"), "key", "left")
            .groupBy("_row").agg(F.sum(F.when(F.col("c") > 0, F.col("m"))).alias("more"),
                                 F.sum(F.col("m") * F.log10((F.coalesce("c", F.lit(0)) + 0.1) / F.lit(float(total)))).alias("logs")))
    zero = F.lit(0)
    return scored.join(rest, "_row", "left").select(
        key, "n_tokens", (F.col("_known") + F.coalesce("more", zero)).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("_base") + F.coalesce("logs", zero)).alias("base_score"), (F.col("_score") + F.coalesce("logs", zero)).alias("score"))
