"""Token counts by Viterbi search over a unigram vocabulary.

An Aho-Corasick automaton lists every vocabulary piece in a stretch of text.  The
search then carries, for each position, the best score and the number of pieces on
the way to it; the pieces themselves are never built.  Ties go to the longer last
piece, as in the tokenizer library.  A character that no piece covers counts as its
UTF-8 bytes where the vocabulary has byte pieces, and otherwise a run of them is one piece.

No piece of such a vocabulary runs from a word into the white space after it.  So
texts fall into stretches that can be searched on their own, and the counts of
frequent stretches are remembered.  Null texts count as empty and have no tokens.

A vocabulary made by pair merging stores ranks where a unigram vocabulary has log
probabilities.  Its pieces get the log probability that Zipf's law gives their rank.
Scores are rounded to binary fractions, which add up exactly in any order, so ties are ties.
"""

import math
from functools import lru_cache

import ahocorasick
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from candela.llm.common import with_computed

MEMO_STRETCHES = 250_000
UNKNOWN_PENALTY = 10.0
SPACE = "▁"


def log_probabilities(scores: dict[str, float]) -> dict[str, float]:
    """The scores of a unigram vocabulary as they are; for merge ranks, log probabilities by Zipf's law."""
    ranked = all(score == round(score) for score in scores.values())
    total = math.log(sum(1 / (i + 1) for i in range(len(scores))))
    order = sorted(scores, key=lambda piece: -scores[piece])
    found = {piece: -math.log(i + 1) - total for i, piece in enumerate(order)} if ranked else scores
    return {piece: round(score * 2**20) / 2**20 for piece, score in found.items()}


class TokenCounter:
    """Counts the pieces in texts.  ``model`` is a sentencepiece model file as bytes; its pieces and scores are used."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.vocab_size())
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) or self.library.is_unused(i)}
        self.bytes = any(map(self.library.is_byte, ids))
        pieces = log_probabilities({self.library.id_to_piece(i): self.library.get_score(i) for i in ids if i not in special})
        self.pieces = pieces
        self.characters = {piece for piece in pieces if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        apart = not any(regex.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces)
        self.stretches = regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart and self.bytes else r"(?s).+").findall
        self.memo: dict[str, int] = {}

    def count(self, stretch: str) -> int:
        if not self.characters.issuperset(stretch):
            return self.count_with_unknown(stretch)
        best, pieces = [0.0], [0]
        # The automaton reports the pieces by their ends, the longest first.
        for end, (length, score) in self.automaton.iter(stretch):
            start = end + 1 - length
            total = best[start] + score
            if len(best) <= end + 1:
                best.append(total)
                pieces.append(pieces[start] + 1)
            elif total > best[-1]:
                best[-1], pieces[-1] = total, pieces[start] + 1
        return pieces[-1]

    def count_with_unknown(self, stretch: str) -> int:
        """The same search where some characters are no pieces of their own."""
        ends: list[list[tuple[int, float]]] = [[] for _ in stretch]
        for end, piece in self.automaton.iter(stretch):
            ends[end].append(piece)
        best = [(0.0, 0, False)]  # per position: best score, pieces so far, whether the last one is unknown
        for end, found in enumerate(ends):
            top = None
            for length, score in found:
                before = best[end + 1 - length]
                if top is None or before[0] + score > top[0]:
                    top = before[0] + score, before[1] + 1, False
            if stretch[end] not in self.characters:
                score, n, unknown = best[end]
                if top is None or score + self.unknown > top[0]:
                    top = score + self.unknown, n + (len(stretch[end].encode()) if self.bytes else not unknown), True
            best.append(top)
        return best[-1][1]

    def __call__(self, text: str | None) -> int:
        total, known = 0, self.memo
        for stretch in self.stretches(self.library.normalize(text)) if text else ():
            n = known.get(stretch)
            if n is None:
                if len(known) >= MEMO_STRETCHES:
                    known.clear()
                known[stretch] = n = self.count(stretch)
            total += n
        return total


@lru_cache(maxsize=1)
def counter_for(model: bytes) -> TokenCounter:
    """One counter for all tasks of a worker process, so that later tasks know the stretches of earlier ones."""
    return TokenCounter(model)


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` plus the number of tokens of each text."""
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        counter = counter_for(model.value)
        return lambda texts: [[counter(x) for x in texts]]

    return with_computed(docs, text, [StructField(name, LongType())], start)
