"""Column expressions shared by the retail jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default report date: analytics are computed "as of" this day, never the wall clock.
AS_OF = "2025-01-01"

# Sale statuses the operational schema allows.
SALE_STATUSES = ("pending", "processing", "completed", "cancelled", "refunded")

# Tax rate applied to the discounted amount of a sale.
TAX_RATE = 0.18

# Spend tiers: name, minimum lifetime spend, discount percent.
TIER_RULES = (("Bronze", 0, 0), ("Silver", 10000, 5), ("Gold", 50000, 10), ("Platinum", 100000, 15))


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_completed(status: str | Column = "status") -> Column:
    """A sale counts as revenue when its status is 'completed', case ignored."""
    return F.lower(col(status)) == F.lit("completed")


def day_of(ts: str | Column) -> Column:
    return F.to_date(col(ts))


def lit_date(d: str) -> Column:
    return F.to_date(F.lit(d))


def lit_ts(ts: str) -> Column:
    return F.to_timestamp_ntz(F.lit(ts))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Calendar days from `earlier` to `later` (dates; timestamps are taken as their date)."""
    return F.datediff(F.to_date(col(later)), F.to_date(col(earlier)))


def whole_months(earlier: str | Column, later: str | Column) -> Column:
    """Whole months elapsed from `earlier` to `later`: the last month only counts when complete."""
    a, b = F.to_date(col(earlier)), F.to_date(col(later))
    raw = (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))
    return (raw - F.when(F.dayofmonth(b) < F.dayofmonth(a), 1).otherwise(0)).cast("int")


def whole_years(earlier: str | Column, later: str | Column) -> Column:
    """Whole years elapsed from `earlier` to `later`."""
    a, b = F.to_date(col(earlier)), F.to_date(col(later))
    raw = F.year(b) - F.year(a)
    before_anniversary = (F.month(b) < F.month(a)) | (
        (F.month(b) == F.month(a)) & (F.dayofmonth(b) < F.dayofmonth(a))
    )
    return (raw - F.when(before_anniversary, 1).otherwise(0)).cast("int")


def sunday_week(d: str | Column) -> Column:
    """Week of year with weeks starting on Sunday, 0 to 53 within the calendar year."""
    d = col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def year_month(ts: str | Column) -> Column:
    return F.date_format(col(ts), "yyyy-MM")


def month_index(ts: str | Column) -> Column:
    """12 x year + month: consecutive months differ by one, across year ends."""
    return F.year(col(ts)) * 12 + F.month(col(ts))


def safe_div(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null (ANSI division would raise)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column, scale: int | None = None) -> Column:
    v = F.lit(100.0) * safe_div(num, den)
    return F.round(v, scale) if scale is not None else v


def band(value: Column, bounds: Sequence[tuple[float, str]], default: str) -> Column:
    """First matching band: `bounds` is [(upper_exclusive, label), ...] in ascending order."""
    expr = None
    for upper, label in bounds:
        expr = F.when(value < upper, label) if expr is None else expr.when(value < upper, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def price_range(price: str | Column) -> Column:
    """Price bands of the catalogue, upper bounds exclusive."""
    return band(col(price), [(10000, "Budget"), (50000, "Mid-Range"), (100000, "Premium")], "Luxury")


def money(c: Column) -> Column:
    """Round a computed amount to cents, halves away from zero."""
    return F.round(c, 2)


def line_amount(unit_price="unit_price", quantity="quantity", discount="discount") -> Column:
    """unit price x quantity x (1 - discount / 100), null discount as 0, exact decimal."""
    d = F.coalesce(col(discount), F.lit(0).cast("decimal(5,2)"))
    return col(unit_price) * col(quantity) * (F.lit(1) - d / F.lit(100))


def is_blank(c: str | Column) -> Column:
    """Null, empty or only white space."""
    return col(c).isNull() | ~col(c).rlike(r"\S")


def null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


_TYPE_RE = re.compile(r"\s*(\w+)\s+(decimal\(\d+,\s*\d+\)|array<[\w(), ]+>|\w+)\s*(?:,|$)")


def parse_columns(spec: str) -> list[tuple[str, str]]:
    """Parse 'a long, b decimal(22,2), c array<bigint>' into (name, type) pairs."""
    out = []
    pos = 0
    while pos < len(spec):
        m = _TYPE_RE.match(spec, pos)
        if not m:
            raise ValueError(f"cannot parse column spec at {spec[pos:]!r}")
        out.append((m.group(1), m.group(2)))
        pos = m.end()
    return out


def conform(df: DataFrame, spec: str) -> DataFrame:
    """Select exactly the published columns, in order, cast to their published types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in parse_columns(spec)])
