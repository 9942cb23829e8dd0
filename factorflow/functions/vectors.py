"""Fixed-rank vector expressions.

The rank is a Python integer known when the plan is built, so a vector
operation of a small rank unrolls into ``rank`` scalar expressions over
``get(array, f)``. That keeps dot products, norms and SGD steps in generated
code. Beyond ``UNROLLED`` elements such code would outgrow what the JVM
compiles, so larger ranks use functions over whole arrays. Both give the same
numbers, summed in the same order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0
UNROLLED = 16


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def element(vec: Column | str, f: int) -> Column:
    """Element ``f`` (zero-based), NULL when out of range."""
    return F.get(_c(vec), f)


def dot(u: Column | str, v: Column | str, rank: int) -> Column:
    """u . v summed in element order; NULL if either side is NULL."""
    u, v = _c(u), _c(v)
    if rank > UNROLLED:
        return F.aggregate(F.zip_with(u, v, lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    terms = [element(u, f) * element(v, f) for f in range(rank)]
    return reduce(lambda a, b: a + b, terms)


def norm(u: Column | str, rank: int) -> Column:
    return F.sqrt(dot(u, u, rank))


def is_finite(x: Column) -> Column:
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False))


def is_servable_vector(vec: Column | str, rank: int) -> Column:
    """Non-null, exactly ``rank`` elements, every element finite."""
    v = _c(vec)
    if rank > UNROLLED:
        return F.coalesce(v.isNotNull() & (F.size(v) == rank) & all_finite(v), F.lit(False))
    checks = [is_finite(element(v, f)) for f in range(rank)]
    return F.coalesce(v.isNotNull() & (F.size(v) == rank) & reduce(lambda a, b: a & b, checks), F.lit(False))


def all_finite(vec: Column | str) -> Column:
    """Every element of an array of any length is finite."""
    return F.forall(_c(vec), lambda x: is_finite(x))


def init_vector(kind: str | Column, id_col: Column | str, rank: int, seed: int) -> Column:
    """Seeded initial vector of an id, uniform on [0, 1).

    Element ``f`` is the first 8 hex digits of md5('seed:kind:id:f'), read
    as an unsigned 32-bit number and divided by 2^32. It needs no id range,
    no state and no coordination, so any task can rebuild any id's vector.
    """
    kind_col = F.lit(kind) if isinstance(kind, str) else kind
    idc = _c(id_col).cast("string")

    def value(f: Column) -> Column:
        digest = F.md5(F.concat_ws(":", F.lit(str(seed)), kind_col, idc, f))
        return F.conv(F.substr(digest, F.lit(1), F.lit(8)), 16, 10).cast("double") / F.lit(TWO_POW_32)

    if rank > UNROLLED:
        elements = F.transform(F.sequence(F.lit(0), F.lit(rank - 1)), lambda f: value(f.cast("string")))
    else:
        elements = F.array(*[value(F.lit(str(f))) for f in range(rank)])
    return F.when(_c(id_col).isNotNull(), elements)


def sgd_update(own: Column | str, other: Column | str, error: Column, learn_rate: float, reg: float, rank: int) -> Column:
    """own' = own - learn_rate * (error * other + reg * own), element-wise."""
    own, other = _c(own), _c(other)
    if rank > UNROLLED:
        return F.zip_with(own, other, lambda a, b: a - F.lit(learn_rate) * (error * b + F.lit(reg) * a))
    return F.array(*[
        element(own, f) - F.lit(learn_rate) * (error * element(other, f) + F.lit(reg) * element(own, f))
        for f in range(rank)
    ])


def clamp(x: Column, lo: float, hi: float) -> Column:
    """Limit to [lo, hi]; NULL stays NULL (least/greatest alone skip NULL)."""
    return F.when(x.isNotNull(), F.least(F.lit(hi), F.greatest(F.lit(lo), x)))
