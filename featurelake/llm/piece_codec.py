"""Exact merge-type (BPE) encoding and decoding of whole texts.

Encoding keeps, for each prefix of a segment, the one token that ends the
prefix's encoding. An automaton lists the pieces that end at a position; the
piece belongs there if it can stand beside the last token of the prefix
before it. The ids are then read from the end backwards. The time is linear
in the text, however long a word is.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.pieces import Remembered, Vocabulary, read_vocabulary, segments, share_model

RAW_BYTE = re.compile("[\udc80-\udcff]")
CLOSING = (".", ",")  # no piece has one right after a letter
NO_PIECE = float("-inf")  # score of a pair that makes no piece
EDGE = -1  # a segment's start, or a character that no piece holds


class PieceEncoder:
    """Encodes texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.alphabet = vocabulary.alphabet
        self.piece_of = {i: piece for piece, i in vocabulary.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece, i in vocabulary.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.piece_bytes = pa.array([text.encode("utf-8", "surrogateescape") for text in vocabulary.texts], pa.binary())
        self.beside = Remembered(self._can_stand_beside)
        self.known = Remembered(self._encode_segment)

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a text, none for a null or empty one."""
        return list(chain.from_iterable(map(self.known.__getitem__, segments(text))))

    def merged(self, text: str) -> list[str]:
        """A short text's pieces by the merge rule itself: join the adjacent
        pair whose piece scores best, the leftmost of equals, until none is left."""
        parts, scores = list(text), self.vocabulary.scores
        joined = [scores.get(pair, NO_PIECE) for pair in map(str.__add__, parts, parts[1:])]
        while joined and (best := max(joined)) > NO_PIECE:
            i = joined.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            for j in range(max(i - 1, 0), min(i + 1, len(joined))):  # the new piece's pairs
                joined[j] = scores.get(parts[j] + parts[j + 1], NO_PIECE)
        return parts

    def _can_stand_beside(self, pair: tuple[int, int]) -> bool:
        """Whether two tokens stay as they are when their texts are merged side by side."""
        kept = [self.piece_of[i] for i in pair if i != EDGE]
        return self.merged("".join(kept)) == kept

    def _encode_segment(self, segment: str) -> tuple[int, ...]:
        if segment[-1:] in CLOSING and segment[-2:-1].isalpha():
            return self.known[segment[:-1]] + self.known[segment[-1]]
        last: list[int | None] = [EDGE] + [None] * len(segment)
        if not self.alphabet.issuperset(segment):
            for i, char in enumerate(segment, 1):
                if char not in self.alphabet:
                    last[i] = EDGE
        beside = self.beside
        for end, (token, length) in self.automaton.iter(segment):
            if last[end + 1] is None:
                before = last[end + 1 - length]
                if before is not None and beside[before, token]:
                    last[end + 1] = token
        ids, end = [], len(segment)
        while end:
            if last[end] == EDGE:
                end -= 1
                ids += [self.vocabulary.byte_ids[b] for b in reversed(segment[end].encode())]
            else:
                ids.append(last[end])
                end -= len(self.piece_of[last[end]])
        return tuple(reversed(ids))


def decode(ids: Iterable[int], vocabulary: Vocabulary) -> str:
    """The text of token ids. Bytes that form no character each become
    U+FFFD; the space that encoding put before the text is taken off."""
    text = "".join(map(vocabulary.texts.__getitem__, ids))
    if RAW_BYTE.search(text):
        text = text.encode("utf-8", "surrogateescape").decode("utf-8", "surrogateescape")
        text = RAW_BYTE.sub("\ufffd", text)
    return text.removeprefix(" ")


@lru_cache(maxsize=1)
def encoder_of(model_bytes: bytes) -> PieceEncoder:
    """This Python process's encoder. It outlives a task, so the next task
    profits from what it remembers."""
    return PieceEncoder(read_vocabulary(model_bytes))


def piece_ids(spark: SparkSession, text: Column, model_path: str) -> Column:
    """Token ids (``array<int>``) of a text column, without begin or end ids;
    empty for a null or empty text."""
    model = share_model(spark, model_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, ids, ends = encoder_of(model.value), array("i"), [0]
        for text in texts:
            ids.extend(encoder.encode(text.as_py()))
            ends.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    return encode(text)


def text_of_ids(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """The text that a column of token ids decodes to; empty for null."""
    model = share_model(spark, model_path)

    @F.arrow_udf("string")
    def decoded(batch: pa.Array) -> pa.Array:
        encoder = encoder_of(model.value)
        pieces = pa.ListArray.from_arrays(batch.offsets, encoder.piece_bytes.take(batch.values))
        try:
            texts = pc.binary_join(pieces, b"").cast(pa.string())
        except pa.ArrowInvalid:  # some bytes form no character
            return pa.array([decode(x.as_py() or (), encoder.vocabulary) for x in batch], pa.string())
        return pc.replace_substring_regex(texts, r"\A ", "", max_replacements=1)

    return decoded(ids)
