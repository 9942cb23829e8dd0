"""Predicates on rating values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_real_rating(rating: Column | str, min_abs_rating: float = 1.0) -> Column:
    """True when a cell holds a rating: non-null, not NaN and |r| >= min.

    NaN, null and values strictly between -min and min are missing values;
    writing one retracts the pair. Never NULL, so it is safe in ``where``.
    Written with ``isnan`` and ``abs`` rather than a cast, which would throw
    on NaN under ANSI mode.
    """
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.coalesce(r.isNotNull() & ~F.isnan(r) & (F.abs(r) >= F.lit(min_abs_rating)), F.lit(False))


def is_usable_rating(rating: Column | str) -> Column:
    """True for an evaluation rating: non-null and not NaN."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.coalesce(r.isNotNull() & ~F.isnan(r), F.lit(False))
