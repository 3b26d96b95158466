"""Parse response timestamps and derive UTC dates and periods.

All functions are independent of the session time zone. Invalid text yields null, not an error.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_MAX_PUSHED_RANGES = 16

_DATE = r"^\d{4}-\d\d-\d\d"
_MINUTE = _DATE + r"[ T]\d\d:\d\d"
_SECOND = _MINUTE + r":\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_END = r"\z"
_SLASH = r"^(\d\d?)/(\d\d?)/(\d{4}) (\d\d?:\d\d)\z"
_DOTTED = r"^(\d\d?)\.(\d\d?)\.(\d{4}) (\d\d?:\d\d:\d\d)\z"


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO date or date-time. Seconds, fraction and offset (default UTC) are optional.

    A plain cast would also accept `2025` or `9:05`, so the format is validated first.
    """
    normalized = (
        F.when(text.rlike(_SECOND + _END), F.concat(text, F.lit("Z")))
        .when(text.rlike(_SECOND + _OFFSET + _END), text)
        .when(text.rlike(_MINUTE + _END), F.concat(text, F.lit(":00Z")))
        .when(
            text.rlike(_MINUTE + _OFFSET + _END),
            F.regexp_replace(text, _MINUTE, "$0:00"),
        )
        .when(text.rlike(_DATE + _END), F.concat(text, F.lit(" 00:00:00Z")))
    )
    return F.try_to_timestamp(normalized)


def slash_timestamp(text: Column) -> Column:
    """Parse month/day/year hour:minute, as in `3/7/2025 9:05`, as UTC."""
    return _parse_timestamp(text, _SLASH, "$3-$1-$2 $4:00Z")


def dotted_timestamp(text: Column) -> Column:
    """Parse day.month.year hour:minute:second, as in `07.03.2025 09:05:00`, as UTC."""
    return _parse_timestamp(text, _DOTTED, "$3-$2-$1 $4Z")


def _parse_timestamp(text: Column, pattern: str, iso_template: str) -> Column:
    return F.when(
        text.rlike(pattern),
        F.try_to_timestamp(F.regexp_replace(text, pattern, iso_template)),
    )


TIME_FORMATS: dict[str, Callable[[Column], Column]] = {
    "iso": iso_timestamp,
    "slash": slash_timestamp,
    "dotted": dotted_timestamp,
}


def parse_timestamp(text: Column, formats: Sequence[str] = ("iso",)) -> Column:
    """Parse text with the first matching entry in `formats` (`TIME_FORMATS` keys), else null."""
    return F.coalesce(*(TIME_FORMATS[name](text) for name in formats))


def day_number(instant: Column | str) -> Column:
    """Return the epoch day of a timestamp: the number of UTC days since 1970-01-01."""
    return F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp, which tables use as their partition key."""
    return F.date_from_unix_date(day_number(instant))


def period_start(day: Column, grain: str) -> Column:
    """Truncate a date to the given grain: `day`, `week` (starting Monday) or `month`."""
    if grain not in ("day", "week", "month"):
        raise ValueError(f"Unknown grain {grain!r}: use day, week or month")
    return day if grain == "day" else F.trunc(day, grain)


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return period_start(utc_day(instant), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds; negative if `end` precedes `start`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def on_days(instant: Column, epoch_days: Iterable[int | None]) -> Column:
    """Build a predicate for timestamps on the given UTC epoch days; None matches null timestamps.

    Filters on a derived date cannot be pushed down to Parquet, so the predicate also includes a
    few timestamp ranges covering the days. These are pushed down to the scan to skip row groups.
    """
    requested_days = set(epoch_days)
    null_predicate = instant.isNull() if None in requested_days else F.lit(False)
    days = sorted(requested_days - {None})
    if not days:
        return null_predicate
    ranges = [
        (instant >= _midnight(first)) & (instant < _midnight(last + 1))
        for first, last in _covering_ranges(days)
    ]
    return null_predicate | (
        reduce(operator.or_, ranges) & day_number(instant).isin(days)
    )


def _covering_ranges(days: Sequence[int]) -> Iterable[tuple[int, int]]:
    """Cover sorted days with at most `_MAX_PUSHED_RANGES` ranges, split at the widest gaps."""
    gaps = [(before, after) for before, after in pairwise(days) if after - before > 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
        : _MAX_PUSHED_RANGES - 1
    ]
    bounds = [days[0], *(day for gap in sorted(widest_gaps) for day in gap), days[-1]]
    return zip(bounds[::2], bounds[1::2], strict=True)


def _midnight(epoch_day: int) -> Column:
    return F.timestamp_seconds(F.lit(epoch_day * _SECONDS_PER_DAY))
