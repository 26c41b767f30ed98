"""Category encodings as native map lookups.

An :class:`Encoding` turns one text column into an integer code through a
literal ``map<string,int>``. Catalyst folds the map into a constant, so the
lookup runs inside whole-stage codegen with no Python in the data path. The
same mapping object is what the lake publishes as a codebook, so the encoder
and the published document cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_map(mapping: dict[str, int]) -> Column:
    """A constant ``map<string,int>`` column."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value).cast("int")]
    return F.create_map(*pairs)


@dataclass(frozen=True)
class Encoding:
    """``target`` = code of ``source`` text in ``mapping``.

    Text matches exactly unless ``ignore_case`` (then the text is lower-cased
    first; white space still matters). Unmapped text and NULL give ``default``
    (NULL unless set).
    """

    target: str
    source: str
    mapping: dict[str, int] = field(hash=False)
    default: int | None = None
    ignore_case: bool = False

    def expression(self, source: Column | str | None = None) -> Column:
        text = _col(source if source is not None else self.source)
        if self.ignore_case:
            text = F.lower(text)
        code = F.try_element_at(literal_map(self.mapping), text)
        if self.default is not None:
            code = F.coalesce(code, F.lit(self.default))
        return code.cast("int")


def encode(df: DataFrame, encodings: list[Encoding] | tuple[Encoding, ...]) -> DataFrame:
    """Add every encoding's target column in one projection."""
    return df.withColumns({e.target: e.expression() for e in encodings})


def decode_expr(mapping_col: Column, code: Column) -> Column:
    """Category whose code in ``mapping_col`` equals ``code``; the smallest
    category text when several share it; NULL for a NULL or unknown code."""
    matches = F.filter(F.map_entries(mapping_col), lambda e: e["value"] == code)
    return F.array_min(F.transform(matches, lambda e: e["key"]))
