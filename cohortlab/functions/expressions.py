"""Scalar column expressions: time offsets, identifiers, clamps, recoding and keyed draws.

Everything here builds a ``Column`` from built-in functions, so it stays inside
whole-stage code generation and never calls back into Python per row.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: str | Column) -> Column:
    """The value as a double with NaN turned into NULL, so aggregates skip it."""
    x = col(c).cast("double")
    return F.nanvl(x, F.lit(None).cast("double"))


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward minus infinity, exact for any long ``a``."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def micros_of_day(ts: str | Column) -> Column:
    """Microseconds since midnight of a timestamp's own wall-clock day."""
    t = col(ts)
    seconds = (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    return F.hour(t).cast("long") * F.lit(3_600_000_000) + F.minute(t).cast("long") * F.lit(60_000_000) + seconds


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    """Microseconds from ``earlier`` to ``later`` on the wall clock (local time without zone).

    Calendar days times 86,400,000,000 plus the difference in time of day: no time zone
    is involved, so daylight-saving changes of the session zone never shift the result.
    """
    days = F.datediff(F.to_date(col(later)), F.to_date(col(earlier))).cast("long")
    return days * F.lit(MICROS_PER_DAY) + micros_of_day(later) - micros_of_day(earlier)


def elapsed_units(later: str | Column, earlier: str | Column, micros_per_unit: int) -> Column:
    """Whole units from ``earlier`` to ``later``, floored; NULL when either is NULL."""
    return floor_div(micros_between(later, earlier), micros_per_unit)


def elapsed_days(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later``, floored: 23:00 to 01:00 the next day is 0,
    23:00 to 22:00 the same day is -1."""
    return elapsed_units(later, earlier, MICROS_PER_DAY)


def elapsed_hours(later: str | Column, earlier: str | Column) -> Column:
    """Whole hours from ``earlier`` to ``later``, floored."""
    return elapsed_units(later, earlier, MICROS_PER_HOUR)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, fractions kept."""
    return micros_between(later, earlier).cast("double") / 1e6


def month_start(ts: str | Column) -> Column:
    """Midnight of the first day of the timestamp's calendar month, without a time zone."""
    return F.trunc(F.to_date(col(ts)), "MM").cast("timestamp_ntz")


def add_days(ts: str | Column, n: str | Column | int) -> Column:
    """The timestamp ``n`` days later (earlier for negative ``n``)."""
    days = F.lit(n) if isinstance(n, int) else col(n)
    return F.timestamp_add("DAY", days, col(ts))


def format_id(prefix: str, n: str | Column, width: int = 5) -> Column:
    """``prefix`` followed by ``n`` zero-padded to at least ``width`` digits; never truncates."""
    return F.format_string(f"{prefix}%0{width}d", col(n).cast("long"))


def clip_int(x: str | Column, lo: int, hi: int) -> Column:
    """Clamp to ``[lo, hi]``, then truncate to a whole number."""
    return F.least(F.greatest(col(x), F.lit(lo)), F.lit(hi)).cast("long")


def lower_bound(x: str | Column, lo: float) -> Column:
    """``x``, but never below ``lo``."""
    return F.greatest(F.lit(float(lo)), col(x))


def round_value(x: str | Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals."""
    return F.bround(col(x), digits)


def recode(c: str | Column, mapping: Mapping[object, str]) -> Column:
    """Map values to labels; values without a label (and NULL) become NULL."""
    out = None
    for key, label in mapping.items():
        cond = col(c) == F.lit(key)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")


# Prognosis labels of the outcome codes: 0 stable, 1 fast progression.
PROGNOSIS_LABELS = {0: "Stabil (0)", 1: "Hurtig (1)"}


def prognosis_label(c: str | Column = "progression_speed_latent") -> Column:
    return recode(c, PROGNOSIS_LABELS)


def keyed_uniform(seed: int, stream: str, *keys: str | Column) -> Column:
    """A uniform draw in (0, 1) that depends only on the seed, the stream name and the key.

    The first 13 hex digits of ``md5('seed:stream:key')`` give a 52-bit integer ``h``;
    the draw is ``(h + 0.5) / 2**52``. Unlike ``rand(seed)`` it does not change with the
    number or order of partitions, so splits and synthetic tables are reproducible.
    """
    parts = [F.lit(f"{seed}:{stream}")] + [F.coalesce(col(k).cast("string"), F.lit("")) for k in keys]
    text = F.concat_ws(":", *parts)
    h = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(float(2**52))


def draw_int(u: Column, lo: int | Column, hi: int | Column) -> Column:
    """Uniform integer in ``[lo, hi)`` (upper bound excluded) from a uniform draw ``u``."""
    lo_c = F.lit(lo) if isinstance(lo, int) else lo
    hi_c = F.lit(hi) if isinstance(hi, int) else hi
    return (lo_c + F.floor(u * (hi_c - lo_c))).cast("long")


def draw_normal(u1: Column, u2: Column, mean: float | Column, sd: float | Column) -> Column:
    """Gaussian draw from two independent uniforms (Box-Muller)."""
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    mean_c = F.lit(float(mean)) if not isinstance(mean, Column) else mean
    sd_c = F.lit(float(sd)) if not isinstance(sd, Column) else sd
    return mean_c + sd_c * z
