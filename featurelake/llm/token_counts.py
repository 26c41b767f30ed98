"""Count-only tokenization with a unigram piece vocabulary.

The best-scoring segmentation is found by dynamic programming over the end
positions of a text; an automaton lists the pieces that end at each. Only the
best score and its number of tokens are carried, never the tokens. Pieces that
end together come longest first and only a strictly better score replaces an
earlier one, which is how the tokenizer breaks ties. A character that the
vocabulary lacks counts as its UTF-8 bytes.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.pieces import Remembered, Vocabulary, read_vocabulary, segments, share_model

UNKNOWN_PENALTY = 10.0  # how far an unknown character scores below the worst piece


class TokenCounter:
    """Counts the tokens of texts under one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.unknown = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.characters = frozenset("".join(vocabulary.ids))
        for char in self.characters - vocabulary.alphabet:
            self.automaton.add_word(char, (1, self.unknown, len(char.encode())))
        self.automaton.make_automaton()
        self.known = Remembered(self._count_segment)

    def count(self, text: str | None) -> int:
        """Number of tokens, 0 for a null or empty text."""
        return sum(map(self.known.__getitem__, segments(text)))

    def _count_segment(self, segment: str) -> int:
        scores: list[float | None] = [0.0] + [None] * len(segment)
        counts = [0] * (len(segment) + 1)
        if not self.characters.issuperset(segment):
            return self._count_with_unknown(segment)
        for end, (length, score, tokens) in self.automaton.iter(segment):
            end += 1
            score += scores[end - length]
            if scores[end] is None or score > scores[end]:
                scores[end], counts[end] = score, counts[end - length] + tokens
        return counts[-1]

    def _count_with_unknown(self, segment: str) -> int:
        """No piece reaches over an unknown character, so the parts between them count alone."""
        total, known = 0, []
        for char in segment + "\n":
            if char in self.characters:
                known.append(char)
                continue
            total += self._count_segment("".join(known)) + len(char.encode())
            known.clear()
        return total - 1  # the line end that closed the last part


@lru_cache(maxsize=1)
def counter_of(model_bytes: bytes) -> TokenCounter:
    return TokenCounter(read_vocabulary(model_bytes))


def token_count(spark: SparkSession, text: Column, model_path: str) -> Column:
    """Token count (``bigint``) of a text column under the pieces and scores
    of a sentencepiece file, read as a unigram model; 0 for null or empty."""
    model = share_model(spark, model_path)

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = counter_of(model.value)
        return pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return count(text)
