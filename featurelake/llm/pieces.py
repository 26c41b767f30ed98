"""Piece vocabularies shared by the tokenizer operators.

The driver reads the sentencepiece model file and broadcasts its bytes, half a
megabyte whatever the data; each Python process builds its tables from them
once. Texts are cut into segments that no piece can span, so a segment's tokens do not depend on
its neighbours and can be remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import SparkSession

SPACE = "▁"  # how pieces write a space
#: A run of spaces belongs to the word after it; a line end stands alone.
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+")
CUT = "\x1f"
REMEMBERED = 600_000
LONGEST_REMEMBERED = 48


@dataclass(frozen=True)
class Vocabulary:
    """Text pieces with their scores, and the ids that stand for raw bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]
    texts: tuple[str, ...]

    @property
    def alphabet(self) -> frozenset[str]:
        return frozenset(piece for piece in self.ids if len(piece) == 1)


def share_model(spark: SparkSession, path: str) -> Broadcast:
    """The content of a model file, sent once to each executor."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def read_vocabulary(model_bytes: bytes) -> Vocabulary:
    """The vocabulary of a sentencepiece model with byte fallback. ``texts``
    holds what each id decodes to; a byte above 127 is a lone surrogate until
    the whole text is put together."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=model_bytes)
    ids, scores, byte_ids, texts = {}, {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte = int(piece[1:-1], 16)
            byte_ids[byte] = i
            texts.append(chr(byte) if byte < 128 else chr(0xDC00 + byte))
        elif model.is_control(i) or model.is_unknown(i):
            texts.append(" ⁇ " if model.is_unknown(i) else "")
        else:
            ids[piece], scores[piece] = i, model.get_score(i)
            texts.append(piece.replace(SPACE, " "))
    if any(re.search(f"\n|[^{SPACE}]{SPACE}", piece) for piece in ids):
        raise ValueError("a piece reaches over a word start or line end, so texts can't be cut there")
    return Vocabulary(ids, scores, tuple(byte_ids), tuple(texts))


def segments(text: str | None) -> list[str]:
    """The segments of a text, with the space that the tokenizer puts before
    it; none for a null or empty text. Some may be empty."""
    if not text:
        return []
    text = SPACE + text.replace(" ", SPACE)
    if SPACE * 2 in text or CUT in text:
        return SEGMENT.findall(text)
    return text.replace(SPACE, CUT + SPACE).replace("\n", f"{CUT}\n{CUT}").split(CUT)


class Remembered(dict):
    """Results of ``work`` by key, in bounded memory over any number of texts:
    when full, what was not used since the last time is forgotten. Long keys
    are not kept."""

    def __init__(self, work: Callable, most: int = REMEMBERED):
        super().__init__()
        self.work, self.most, self.older = work, most, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.work(key)
            if isinstance(key, str) and len(key) > LONGEST_REMEMBERED:
                return value
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
