"""Array and across-columns row statistics.

Lists are array columns, so every fold runs inside Spark's generated code;
nothing is collected per row into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_null_list(cols: Sequence[str | Column]) -> Column:
    """The non-NULL values of several columns, in column order."""
    return F.array_compact(F.array(*[_col(c) for c in cols]))


def array_sum(c: str | Column, zero: str = "bigint") -> Column:
    """Left fold by addition starting from a wide zero; 0 for an empty list."""
    return F.aggregate(_col(c), F.lit(0).cast(zero),
                       lambda acc, x: acc + x.cast(zero))


def array_length(c: str | Column) -> Column:
    return F.size(_col(c))


def array_last(c: str | Column) -> Column:
    """Last element, NULL for an empty or NULL list."""
    return F.try_element_at(_col(c), F.lit(-1))


def array_average(c: str | Column, default: Column | None = None) -> Column:
    """Mean of the elements; NULL (or ``default``) for an empty list."""
    avg = F.try_divide(array_sum(c, "double"), F.size(_col(c)).cast("double"))
    return avg if default is None else F.coalesce(avg, default)


def array_reverse(c: str | Column) -> Column:
    return F.reverse(_col(c))


def array_median(c: str | Column) -> Column:
    """Median of the non-NULL elements; the mean of the middle two for an even count."""
    s = F.array_sort(F.array_compact(_col(c)))
    n = F.size(s)
    mid = F.floor(n / 2).cast("int")
    lo = F.get(s, mid - 1).cast("double")
    hi = F.get(s, mid).cast("double")
    return (F.when(n == 0, F.lit(None).cast("double"))
            .when(n % 2 == 1, hi)
            .otherwise((lo + hi) / 2))


def row_mean(cols: Sequence[str | Column]) -> Column:
    """Mean across columns of one row, skipping NULLs; NULL when all are NULL."""
    return array_average(non_null_list(cols))


def row_median(cols: Sequence[str | Column]) -> Column:
    """Median across columns of one row, skipping NULLs."""
    return array_median(non_null_list(cols))


def row_null_count(cols: Sequence[str | Column]) -> Column:
    """Number of NULL columns in a row."""
    return sum((_col(c).isNull().cast("int") for c in cols), F.lit(0))
