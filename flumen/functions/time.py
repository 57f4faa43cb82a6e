"""Event-time expressions: stand-in times and epoch-aligned windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

TEN_MINUTES = "10 minutes"


def to_epoch_ms(value: str | dt.datetime | int) -> int:
    """Milliseconds since the epoch for an ISO text, aware datetime or int."""
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp() * 1000)


def stable_offset_ms(key: Column, range_ms: int) -> Column:
    """A repeatable pseudo-random offset in ``[0, range_ms)`` derived from ``key``.

    The value of the first 15 hexadecimal digits of MD5(key), modulo the range:
    the same key always maps to the same offset, so reruns and retries agree.
    """
    h = F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(range_ms))


def stand_in_time(key: Column, min_ms: int, max_ms: int) -> Column:
    """A timestamp in ``[min, max)`` chosen by ``stable_offset_ms``."""
    if min_ms >= max_ms:
        raise ValueError("the time range is empty: min must be before max")
    return F.timestamp_millis(F.lit(min_ms) + stable_offset_ms(key, max_ms - min_ms))


def tumbling(ts: Column | str, size: str = TEN_MINUTES) -> Column:
    """The half-open, epoch-aligned window ``struct<start, end>`` holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.window(c, size)


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_DAY_MICROS = 86_400_000_000


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of ``ts`` as TIMESTAMP_NTZ, whatever the session zone.

    Built by interval arithmetic from the epoch (no zone conversion at all),
    so daylight-saving gaps and repeated hours of the session zone cannot
    shift it.
    """
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(_DAY_MICROS))
    seconds = (micros - days * F.lit(_DAY_MICROS)).cast("decimal(18,0)") / F.lit(1_000_000)
    return F.expr(_EPOCH_NTZ) + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0),
                                                   seconds.cast("decimal(18,6)"))


def dated_bound(ts: Column | str) -> Column:
    """A window bound as UTC text ``yyyyMMdd'T'HHmmss``, with any fraction of a second after a point.

    Formatted from the zone-free UTC wall clock's text form; ``date_format``
    is avoided because it reads its input through the session zone.
    """
    text = F.translate(utc_wall_clock(ts).cast("string"), "-:", "")
    return F.regexp_replace(text, " ", "T")


def parse_dated_bound(text: Column) -> Column:
    """Inverse of ``dated_bound``: the instant named by UTC text ``yyyyMMdd'T'HHmmss``, with any fraction of a second."""
    seconds = F.to_timestamp(F.concat(F.substring(text, 1, 15), F.lit("Z")), "yyyyMMdd'T'HHmmssX")
    fraction = F.concat(F.lit("0"), F.substring(text, 16, 7)).cast("decimal(7,6)")
    return F.timestamp_micros(F.unix_micros(seconds) + (fraction * 1_000_000).cast("bigint"))
