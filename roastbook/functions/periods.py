"""Month arithmetic on ``yyyymm`` integer periods.

Integer arithmetic on yyyymm breaks at year ends (201712 + 1 is not a month),
so stepping goes through dates and back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month(period: Column) -> Column:
    return period % 100


def year(period: Column) -> Column:
    return (period / 100).cast("int")


def to_date(period: Column) -> Column:
    """The first day of the month; null for a period whose month is not 1-12."""
    m = month(period)
    return F.when(m.between(1, 12), F.make_date(year(period), m, F.lit(1)))


def from_date(d: Column) -> Column:
    return (F.year(d) * 100 + F.month(d)).cast("int")


def months_between(start: Column, end: Column) -> Column:
    """Inclusive list of periods from start to end; empty when start > end."""
    s, e = to_date(start), to_date(end)
    seq = F.sequence(s, e, F.expr("INTERVAL 1 MONTH"))
    ok = (start <= end) & s.isNotNull() & e.isNotNull()
    return F.when(ok, F.transform(seq, from_date)).otherwise(F.array().cast("array<int>"))


def period_of(year_col: Column, month_col: Column) -> Column:
    return (year_col * 100 + month_col).cast("int")
