"""Game start times and periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def start_time(date="UTCDate", time="UTCTime") -> Column:
    """``YYYY.MM.DD`` and ``HH:MM:SS`` as a UTC timestamp; NULL if unparsable."""
    written = F.concat_ws(" ", _col(date), _col(time), F.lit("+0000"))
    return F.try_to_timestamp(written, F.lit("yyyy.MM.dd HH:mm:ss xx"))


def in_utc(timestamp) -> Column:
    """The timestamp's UTC wall clock, to take hours, days or years from in any session."""
    seconds = F.unix_micros(_col(timestamp)).cast("decimal(18,0)") / F.lit(1_000_000)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def game_month(date="UTCDate") -> Column:
    """``YYYY-MM`` of a ``YYYY.MM.DD`` date."""
    return F.regexp_replace(F.substring(_col(date), 1, 7), r"\.", "-")


def game_year(date="UTCDate") -> Column:
    return F.substring(_col(date), 1, 4).try_cast("int")


def dump_year(dump_month="dump_month") -> Column:
    """Year of a ``YYYY-MM`` dump label, as an integer."""
    return F.substring(_col(dump_month), 1, 4).try_cast("int")


def dump_quarter(dump_month="dump_month") -> Column:
    """Calendar quarter 1 to 4 of a ``YYYY-MM`` dump label."""
    return ((F.substring(_col(dump_month), 6, 2).try_cast("int") - 1) / 3).cast("int") + 1


def months_between_labels(earlier, later) -> Column:
    """Whole months from one ``YYYY-MM`` label to another."""
    def idx(c):
        return F.substring(c, 1, 4).try_cast("int") * 12 + F.substring(c, 6, 2).try_cast("int")
    return (idx(_col(later)) - idx(_col(earlier))).cast("int")
