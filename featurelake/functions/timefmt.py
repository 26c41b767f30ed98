"""Text forms of run times used by the lake.

A watermark is stored as ``yyyy-MM-dd HH:mm:ss``; the version (directory
name) made from it replaces ' ' by '_' and ':' by '-', which keeps versions
sorting in time order; the load stamp written into gold rows uses that same
``yyyy-MM-dd_HH-mm-ss`` form.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

WATERMARK_FORMAT = "%Y-%m-%d %H:%M:%S"
VERSION_FORMAT = "%Y-%m-%d_%H-%M-%S"


def parse_watermark(text: str) -> datetime:
    return datetime.strptime(text, WATERMARK_FORMAT)


def version_name(watermark_text: str) -> str:
    """Directory name of the version a watermark names."""
    return watermark_text.replace(" ", "_").replace(":", "-")


def load_stamp(run_ts: datetime | str) -> str:
    """``yyyy-MM-dd_HH-mm-ss`` text of a run time (whole seconds)."""
    if isinstance(run_ts, str):
        run_ts = parse_watermark(run_ts)
    return run_ts.strftime(VERSION_FORMAT)


def watermark_text(run_ts: datetime) -> str:
    return run_ts.strftime(WATERMARK_FORMAT)


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 of a ``timestamp_ntz`` wall-clock
    time, built from its calendar fields so that no session time zone (and no
    daylight-saving gap) takes part."""
    day = F.unix_date(F.to_date(ts)).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (day * F.lit(86_400_000_000) + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(ts).cast("bigint") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("bigint"))
