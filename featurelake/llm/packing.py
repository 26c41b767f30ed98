"""Packing tokenized documents into training sequences of several lengths.

Each task packs its own part of the table, a bounded window of tokens at a
time, so packing needs no shuffle and no task's memory grows with the data.
Within a window, pieces go longest first into the open sequence with the least
sufficient room. Where none fits, the permitted length that costs least per
token it can still receive is opened. Every choice of permitted lengths is
tried, each sequence is cut down to the smallest length that holds its
contents, and the cheapest result stays.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

LENGTHS = (2048, 4096, 8192)
WINDOW_TOKENS = 1 << 22
#: How the rank files' vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer gaps are cut, since the tokenizer can't take them whole.
LONG_GAP = re.compile(r"(\s{4096})")
SEQUENCE = ("sequence_id bigint, capacity int, n_tokens int, doc_ids array<bigint>, "
            "spans array<struct<doc_id: bigint, first: bigint, length: int>>, token_ids array<int>")


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: linear layers plus attention,
    which reaches the linear part's share at 32,768 tokens."""
    return length * (1 + length / 32768)


def pack(sizes: Sequence[int], costs: Mapping[int, float]) -> list[tuple[int, list[int]]]:
    """Sequences as (length, indexes into ``sizes``) that hold every piece
    once. ``costs`` has the cost of each permitted length; no piece may be
    longer than the longest."""
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    longest = sizes[order[0]] if order else 0
    lengths = sorted(costs)
    plans = [_best_fit(sizes, order, {c: costs[c] for c in chosen}, lengths)
             for n in range(1, len(lengths) + 1) for chosen in combinations(lengths, n) if chosen[-1] >= longest]
    return min(plans, key=lambda plan: sum(costs[length] for length, _ in plan))


def _best_fit(sizes: Sequence[int], order: list[int], costs: Mapping[int, float],
              lengths: list[int]) -> list[tuple[int, list[int]]]:
    left = sum(sizes)
    with_room: dict[int, list[int]] = {}  # room: open sequences
    rooms = 0  # bit r is set if a sequence has room for exactly r tokens
    packed: list[list[int]] = []
    for i in order:
        size = sizes[i]
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room = min((c for c in costs if c >= size), key=lambda c: (costs[c] / max(1, min(c, left)), -c))
            sequence = len(packed)
            packed.append([])
        packed[sequence].append(i)
        left -= size
        with_room.setdefault(room - size, []).append(sequence)
        rooms |= 1 << (room - size)
    used = [sum(sizes[i] for i in items) for items in packed]
    return [(next(c for c in lengths if c >= n), items) for n, items in zip(used, packed)]


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def token_ids(tokenizer, text: str) -> list[int]:
    """A text's token ids. They decode to the text, however long its gaps are."""
    return [token for part in LONG_GAP.split(text) for token in tokenizer.encode_ordinary(part)]


def pack_documents(spark: SparkSession, docs: DataFrame, ranks_path: str, lengths: Sequence[int] = LENGTHS,
                   window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Training sequences that together hold every token of every row's
    ``text`` once, each row's tokens followed by one end token (the first id
    after the vocabulary).

    Texts longer than the longest permitted length are continued in further
    sequences. A null or empty text is its end token alone; rows with a null
    or repeated ``doc_id`` are packed like all others; an empty table gives no
    sequence. Other columns are ignored. ``spans`` says which tokens of which
    document follow one another in ``token_ids``. ``sequence_id`` numbers the
    sequences of each input partition.
    """
    costs = {length: sequence_cost(length) for length in lengths}
    longest = max(lengths)
    with open(ranks_path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, number = _tokenizer(ranks.value), TaskContext.get().partitionId() << 33
        pieces: list[tuple[int | None, int, np.ndarray]] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*token_ids(tokenizer, text.as_py() or ""), tokenizer.n_vocab], np.int32)
                held += len(ids)
                pieces += [(doc_id.as_py(), at, ids[at:at + longest]) for at in range(0, len(ids), longest)]
                if held >= window_tokens:
                    packed = pack([len(piece[2]) for piece in pieces], costs)
                    yield _rows(packed, pieces, number)
                    number, held, pieces = number + len(packed), 0, []
        if pieces:
            yield _rows(pack([len(piece[2]) for piece in pieces], costs), pieces, number)

    return docs.select("doc_id", "text").mapInArrow(sequences, SEQUENCE)


def _rows(packed: list[tuple[int, list[int]]], pieces: list[tuple[int | None, int, np.ndarray]],
          number: int) -> pa.RecordBatch:
    order = [i for _, items in packed for i in items]
    per_sequence = pa.array(np.cumsum([0] + [len(items) for _, items in packed]), pa.int32())
    tokens = [sum(len(pieces[i][2]) for i in items) for _, items in packed]
    doc_ids = pa.array([pieces[i][0] for i in order], pa.int64())
    spans = pa.StructArray.from_arrays(
        [doc_ids, pa.array([pieces[i][1] for i in order], pa.int64()),
         pa.array([len(pieces[i][2]) for i in order], pa.int32())], ["doc_id", "first", "length"])
    return pa.RecordBatch.from_arrays(
        [pa.array(range(number, number + len(packed)), pa.int64()),
         pa.array([length for length, _ in packed], pa.int32()),
         pa.array(tokens, pa.int32()),
         pa.ListArray.from_arrays(per_sequence, doc_ids),
         pa.ListArray.from_arrays(per_sequence, spans),
         pa.ListArray.from_arrays(pa.array(np.cumsum([0] + tokens), pa.int32()),
                                  pa.array(np.concatenate([pieces[i][2] for i in order])))],
        ["sequence_id", "capacity", "n_tokens", "doc_ids", "spans", "token_ids"])
