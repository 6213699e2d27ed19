"""Column-level helpers: encodings, currency conversion, clocks and ratios.

All helpers return JVM-side ``Column`` expressions so that they stay inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from moneytrail.config import DEFAULT_CONFIG, SECONDS_PER_DAY

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def z(c: ColumnOrName) -> Column:
    """Missing counts as zero."""
    return F.coalesce(_col(c), F.lit(0))


def encode_self_flag(c: ColumnOrName) -> Column:
    """``Y`` 1, ``N`` 0, ``UNK`` -1; anything else, null included, is null."""
    c = _col(c)
    return (
        F.when(c == "Y", F.lit(1))
        .when(c == "N", F.lit(0))
        .when(c == "UNK", F.lit(-1))
        .cast("int")
    )


def rate_map(rates: Mapping[str, float] | None = None) -> Column:
    """Literal map from currency code to its TWD rate, as doubles."""
    rates = DEFAULT_CONFIG.rates if rates is None else rates
    entries: list[Column] = []
    for code, rate in rates.items():
        entries += [F.lit(code), F.lit(float(rate)).cast("double")]
    return F.create_map(*entries)


def convert_currency(
    amount: ColumnOrName, code: ColumnOrName, rates: Mapping[str, float] | None = None
) -> Column:
    """Amount in TWD; a code without a rate (or null) gives null and keeps the row."""
    return _col(amount).cast("double") * F.try_element_at(rate_map(rates), _col(code))


def time_parts(c: ColumnOrName) -> tuple[Column, Column]:
    """Seconds since midnight and the hour of an ``HH:MM:SS`` text."""
    parts = F.split(_col(c), ":")
    h = parts.getItem(0).cast("int")
    m = parts.getItem(1).cast("int")
    s = parts.getItem(2).cast("int")
    return (h * 3600 + m * 60 + s).cast("int"), h


def encode_channel(c: ColumnOrName) -> Column:
    """``UNK`` becomes -1; any other value is read as an integer, null if beyond 32 bits."""
    c = _col(c)
    return F.when(c == "UNK", F.lit(-1)).otherwise(c.try_cast("int"))


def event_clock(day: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Single integer clock in seconds: ``day * 86400 + seconds`` as a 64-bit value."""
    return _col(day).cast("long") * SECONDS_PER_DAY + _col(seconds).cast("long")


def ratio(a: ColumnOrName, b: ColumnOrName, eps: float | None = None) -> Column:
    """Smoothed ratio ``a / (b + eps)``; null when either side is null."""
    eps = DEFAULT_CONFIG.ratio_epsilon if eps is None else eps
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double") + F.lit(eps))


def is_round(amount: ColumnOrName, unit: float | None = None) -> Column:
    """Floating-point remainder of the amount by ``unit`` is exactly zero; null is not round."""
    unit = DEFAULT_CONFIG.round_unit if unit is None else unit
    return F.coalesce((_col(amount) % F.lit(float(unit))) == 0.0, F.lit(False))


def weekday(day: ColumnOrName) -> Column:
    """Day number modulo 7, always in 0..6."""
    return F.pmod(_col(day), F.lit(7)).cast("int")


def is_listed(code: ColumnOrName, codes: Sequence[str] | None) -> Column:
    """Whether a currency code counts: any code that isn't null, or one of ``codes`` if given."""
    if codes is None:
        return _col(code).isNotNull()
    return F.coalesce(_col(code).isin(*codes), F.lit(False)) if codes else F.lit(False)


def code_map(codes: Sequence[str], value: Callable[[Column], Column], value_type: str = "bigint") -> Column:
    """Map with exactly one entry per listed code; ``value`` makes it from the code, null as 0."""
    if not codes:
        return F.create_map().cast(f"map<string,{value_type}>")
    keys = F.array(*[F.lit(code) for code in codes])
    return F.map_from_arrays(keys, F.transform(keys, lambda code: z(value(code)).cast(value_type)))


def zero_filled(c: ColumnOrName, dtype: str) -> Column:
    """Null, NaN and infinities become 0, cast to ``dtype``."""
    c = _col(c)
    if dtype in ("double", "float"):
        bad = c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
        return F.when(bad, F.lit(0.0)).otherwise(c).cast(dtype)
    return F.coalesce(c, F.lit(0)).cast(dtype)


def cleaned(df_columns: Iterable[tuple[str, str]], keep: Iterable[str] = ()) -> list[Column]:
    """Select list that zero-fills every numeric feature column except ``keep``."""
    keep = set(keep)
    out: list[Column] = []
    for name, dtype in df_columns:
        if name in keep:
            out.append(F.col(name))
        elif dtype in ("double", "float", "bigint", "int", "smallint", "tinyint"):
            out.append(zero_filled(F.col(name), dtype).alias(name))
        elif dtype.startswith("map<"):
            out.append(F.coalesce(F.col(name), F.create_map().cast(dtype)).alias(name))
        else:
            out.append(F.col(name))
    return out
