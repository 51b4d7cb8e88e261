"""Column expressions for the time key ``t``.

A key is text such as ``069.7``: whole seconds after the origin written with
at least three digits, a point and the tenth. Keys are compared and sorted as
numbers (through the integer *tick*, the count of tenths), never as text,
because text order breaks at 1000 s and because unpadded spellings such as
``52.5`` name the same partition as ``052.5``.
"""

from __future__ import annotations

import calendar
import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronolake.settings import ORIGIN

KEY_DECIMAL = "decimal(18,1)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def origin_ntz(origin: _dt.datetime = ORIGIN) -> Column:
    """The origin as a timestamp-without-zone literal."""
    return F.expr(f"TIMESTAMP_NTZ '{origin:%Y-%m-%d %H:%M:%S.%f}'")


def origin_epoch_micros(origin: _dt.datetime = ORIGIN) -> int:
    """Microseconds from the Unix epoch to the origin read as UTC."""
    return calendar.timegm(origin.timetuple()) * 1_000_000 + origin.microsecond


def key_seconds(t: Column | str) -> Column:
    """Exact seconds of a stored key text; null when the text is not a key.

    A leading ``t=`` (a folder name) is accepted, so that ``t=052.5``,
    ``052.5`` and ``52.5`` all give 52.5.
    """
    text = F.regexp_replace(_col(t), r"^t=", "")
    valid = text.rlike(r"^[0-9]+(\.[0-9])?$")
    return F.when(valid, text.try_cast(KEY_DECIMAL))


def seconds_tick(seconds: Column | str) -> Column:
    """Whole tenths of an exact seconds value: 69.7 gives 697."""
    return (_col(seconds) * 10).cast("bigint")


def key_tick(t: Column | str) -> Column:
    """Tick of a stored key text, null for text that is not a key."""
    return seconds_tick(key_seconds(t))


def tick_key(tick: Column | str) -> Column:
    """Canonical key text of a tick: 697 gives ``069.7``, 10007 gives ``1000.7``."""
    k = _col(tick)
    return F.when(k.isNotNull(), F.format_string("%03d.%d", F.floor(k / 10), F.pmod(k, F.lit(10))))


def format_key(bucket: Column | str, slot: Column | str) -> Column:
    """Key text of a whole second and a tenth: (69, 7) gives ``069.7``."""
    b, s = _col(bucket), _col(slot)
    return F.when(b.isNotNull() & s.isNotNull(), F.format_string("%03d.%d", b, s))


def canonical_key(t: Column | str) -> Column:
    """Canonical spelling of a stored key: ``52.5`` becomes ``052.5``."""
    return tick_key(key_tick(t))


def tick_seconds(tick: Column | str) -> Column:
    """Exact seconds of a tick as decimal(18,1)."""
    return (_col(tick).cast("decimal(18,0)") / 10).cast(KEY_DECIMAL)


def elapsed_tick(ts: Column | str, origin: _dt.datetime = ORIGIN, speed: int = 1) -> Column:
    """Whole tenths from the origin to ``ts``, truncated; null before the origin.

    ``speed`` compresses time: with speed 10 one key-tenth spans a second.
    """
    micros = F.timestamp_diff("MICROSECOND", origin_ntz(origin), _col(ts).cast("timestamp_ntz"))
    divisor = F.lit(100_000 * int(speed)).cast("bigint")
    return F.when(micros >= 0, F.floor(micros / divisor).cast("bigint"))


def elapsed_time_key(ts: Column | str, origin: _dt.datetime = ORIGIN, speed: int = 1) -> Column:
    """Key text of the tenth in which ``ts`` falls; null before the origin or for null."""
    return tick_key(elapsed_tick(ts, origin, speed))


def tick_start(tick: Column | str, origin: _dt.datetime = ORIGIN) -> Column:
    """Event time of a tick: the origin plus the tick's seconds, exactly."""
    return F.timestamp_add("MICROSECOND", _col(tick) * F.lit(100_000).cast("bigint"), origin_ntz(origin))


def event_time(t: Column | str, origin: _dt.datetime = ORIGIN) -> Column:
    """Event time of a stored key: the origin plus the key's seconds."""
    return tick_start(key_tick(t), origin)


def key_in_range(t: Column | str, since: str | None = None, until: str | None = None,
                 include_since: bool = False) -> Column:
    """Numeric range test on a key: ``since < t <= until`` (bounds optional).

    Bounds are compared as exact decimals, so a filter on a lake's partition
    column ``t`` still reaches the scan as a partition filter.
    """
    s = key_seconds(t)
    cond = s.isNotNull()
    if since is not None:
        lo = F.lit(Decimal(str(since))).cast(KEY_DECIMAL)
        cond = cond & ((s >= lo) if include_since else (s > lo))
    if until is not None:
        cond = cond & (s <= F.lit(Decimal(str(until))).cast(KEY_DECIMAL))
    return cond


def key_equals(t: Column | str, key: str) -> Column:
    """Numeric equality of a key with one key value (``52.5`` equals ``052.5``)."""
    return key_seconds(t) == F.lit(Decimal(str(key))).cast(KEY_DECIMAL)


def hash_slot(key: Column | str, slots: int = 10, seed: str | None = None) -> Column:
    """Reproducible slot 0..slots-1 from the MD5 of the key's decimal text.

    The first eight hex digits of the digest are read as an unsigned number;
    a seed, when given, is prepended to the text.
    """
    text = _col(key).cast("string")
    if seed is not None:
        text = F.concat(F.lit(str(seed)), text)
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(int(slots))).cast("int")
