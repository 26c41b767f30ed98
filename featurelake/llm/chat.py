"""Chat records of many layouts as one marked-up training text.

A record is a JSON object. The paths of its fields, nested ones included, are
hashed to a fingerprint that selects a declarative mapping to turns. The turns
are written into one template; control strings inside texts are escaped so that
they cannot be taken for markup, and reading the template back gives the turns
exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that chat templates give a meaning: each begins with < or [.
CONTROL = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")
GUARD = "\\"
_RESTS = "|".join(re.escape(text[1:]) for text in CONTROL)
_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_RESTS})")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_RESTS})")
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(MIDDLE)}(.*?){re.escape(END)}", re.DOTALL)
LEARNED_ROLE = "assistant"

Turn = tuple[str, str]


@dataclass(frozen=True)
class Layout:
    """How records with the same fields become turns: either one turn for each
    of ``fields`` (field, role), joined where consecutive roles are equal, or
    one for each element of the list ``items``. ``optional`` fields may be
    missing; ``roles`` renames roles."""

    name: str
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()
    items: str = ""
    role: str = ""
    text: str = ""
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> Iterable[tuple[str, ...]]:
        """Every set of field paths that this layout covers."""
        if self.items:
            fixed = [(f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"), (f"{self.items}[none]",)]
        else:
            fixed = [tuple(name for name, _ in self.fields if name not in self.optional)]
        for n in range(len(self.optional) + 1):
            for more in combinations(self.optional, n):
                yield from (paths + more for paths in fixed)

    def turns(self, record: dict) -> list[Turn]:
        if self.items:
            return [(self.roles.get(_text(x.get(self.role)), _text(x.get(self.role))), _text(x.get(self.text)))
                    for x in record[self.items]]
        turns: list[Turn] = []
        for name, role in self.fields:
            if name in record:
                if turns and turns[-1][0] == role:
                    turns[-1] = (role, f"{turns[-1][1]}\n\n{_text(record[name])}")
                else:
                    turns.append((role, _text(record[name])))
        return turns


LAYOUTS = (
    Layout("messages", items="messages", role="role", text="content"),
    Layout("shared", items="conversations", role="from", text="value",
           roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt", fields=(("system", "system"), ("prompt", "user"), ("response", "assistant")),
           optional=("system",)),
    Layout("instruction", fields=(("system", "system"), ("instruction", "user"), ("input", "user"),
                                  ("output", "assistant")), optional=("system", "input")),
)


def _text(value: object) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of a record's fields; ``[]`` stands for any element of a list,
    ``[none]`` for a list without elements."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(x, f"{at}.{name}" if at else name) for name, x in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(x, f"{at}[]") for x in value)) or {f"{at}[none]"}
    return {at}


def fingerprint(paths: Iterable[str]) -> str:
    """Hash of a set of field paths, in any order."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()[:16]


def escape(text: str) -> str:
    """``text`` without control strings: a backslash parts each one's first
    character from the rest."""
    return _ESCAPE.sub(rf"\1\2{GUARD * 2}", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def render(turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The marked-up text and the spans of it (start, end) that training
    should learn: each assistant text."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        opening, body = f"{START}{escape(role)}{MIDDLE}", escape(text)
        parts += [opening, body, END]
        if role == LEARNED_ROLE:
            spans.append((at + len(opening), at + len(opening) + len(body)))
        at += len(opening) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[Turn]:
    """The turns of a marked-up text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_records(records: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Struct of ``fingerprint``, ``layout``, ``formatted`` and ``learned``
    (spans under the loss mask) for a column of JSON records.

    A null text or role counts as empty. A record whose fields match no layout
    keeps its fingerprint and has null elsewhere, so that new layouts can be
    found and added; text that is no JSON object has null in all of them.
    """
    by_fingerprint = {fingerprint(paths): layout for layout in layouts for paths in layout.paths()}

    @F.arrow_udf("fingerprint string, layout string, formatted string, learned array<struct<first: int, last: int>>")
    def formatted(batch: pa.Array) -> pa.Array:
        rows = []
        for value in batch:
            try:
                record = json.loads(value.as_py() or "null")
            except ValueError:
                record = None
            key = fingerprint(field_paths(record)) if isinstance(record, dict) else None
            layout = by_fingerprint.get(key)
            text, spans = render(layout.turns(record)) if layout else (None, None)
            rows.append({"fingerprint": key, "layout": layout and layout.name, "formatted": text,
                         "learned": None if spans is None else [{"first": a, "last": b} for a, b in spans]})
        return pa.array(rows, FORMATTED)

    return formatted(records)


FORMATTED = pa.struct([("fingerprint", pa.string()), ("layout", pa.string()), ("formatted", pa.string()),
                       ("learned", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))])
READ = pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                  ("learned_text", pa.string())])


def read_formatted(formatted: Column, learned: Column) -> Column:
    """Struct of the ``turns`` (role, text) that a marked-up text holds and the
    ``learned_text`` under its loss mask, unescaped; null for a null text."""

    @F.arrow_udf("turns array<struct<role: string, text: string>>, learned_text string")
    def read(texts: pa.Array, masks: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts.to_pylist(), masks.to_pylist()):
            rows.append(None if text is None else {
                "turns": [{"role": role, "text": body} for role, body in parse(text)],
                "learned_text": "".join(unescape(text[x["first"]:x["last"]]) for x in spans or ())})
        return pa.array(rows, READ)

    return read(formatted, learned)
