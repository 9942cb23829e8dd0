"""Items liked by the same users, counted over every user whatever the number of likes.

Two items meet once per user who likes both, so a user with k likes stands for k^2 meetings, far more than
there are likes. Only likes are shuffled: items are cut into groups, and every two groups are one task, which
holds all likes of both, counts the meetings as numbers and passes on each item's best partners alone.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorflow.operators.nearest import column, search
from factorflow.session import fresh_dir

# Python workers need not have this package installed: the kernels below are
# shipped with their helpers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP_LIKES = 1 << 23
"""Likes of a group of items, about: 128 MB."""
GROUPS = 6
"""Groups that the items are cut into at least, to keep many tasks busy."""
PART = 256
"""Items of a group, about, where there are too few for that many groups."""
AT_ONCE = 1 << 22
"""Meetings counted at once."""


def also_liked(likes: DataFrame, n: int = 10) -> DataFrame:
    """Each item's ``n`` nearest items by shared users: (item_id, rank, neighbor_id, common, similarity).

    ``likes`` holds distinct (user_id, item_id). Similarity is the number of users who like both items divided
    by the number who like either. Ties go to more common users, then to the smaller id.
    """
    path = fresh_dir(likes.sparkSession, "likes")
    likes.select(F.col("item_id").alias("id"), "user_id").write.parquet(path)
    likes = likes.sparkSession.read.parquet(path)
    size = likes.agg(F.count(F.lit(1)).alias("likes"), F.approx_count_distinct("id").alias("items")).first()
    groups = max(1, math.ceil(size.likes / GROUP_LIKES), min(GROUPS, math.ceil(size["items"] / PART)))
    found = search(likes, likes, groups, groups, meeting_kernel(n), "item_id long, neighbor_id long, common long, similarity double")
    best = Window.partitionBy("item_id").orderBy(F.desc("similarity"), F.desc("common"), "neighbor_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.select("item_id", "rank", "neighbor_id", "common", "similarity")


def meeting_kernel(n: int) -> Callable:
    """The ``n`` best partners among the right items of every left item; both sides hold all likes of their items."""
    def kernel(left: pa.StructArray, right: pa.StructArray) -> Iterator[pa.RecordBatch]:
        items, users = column(left, "id"), column(left, "user_id")
        order = np.argsort(items, kind="stable")
        items, users = items[order], users[order]
        edges = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1], [True]]))
        names, fans = items[edges[:-1]], np.diff(edges)
        others, other = np.unique(column(right, "id"), return_inverse=True)
        other_fans, other_users = np.bincount(other), column(right, "user_id")
        order = np.argsort(other_users, kind="stable")
        other, other_users = other[order], other_users[order]
        # What the user of each left like likes on the right stands side by side there.
        first = np.searchsorted(other_users, users)
        sizes = np.searchsorted(other_users, users, side="right") - first
        before = np.append(0, np.cumsum(sizes))

        def met(start: int, end: int) -> np.ndarray:
            """The right items that the left likes from ``start`` to ``end`` meet, in their order."""
            shift = first[start:end] - (before[start:end] - before[start])
            return other[np.repeat(shift, sizes[start:end]) + np.arange(before[end] - before[start])]

        def counted(item: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """(left item, right item, common users) of the left items from ``item`` to ``end``, in this order."""
            if end == item + 1:
                # The fans of one item may meet more than fits in memory, so they come in parts.
                common, start = np.zeros(len(others), np.int64), edges[item]
                while start < edges[end]:
                    stop = max(start + 1, min(edges[end], np.searchsorted(before, before[start] + AT_ONCE, side="right") - 1))
                    common += np.bincount(met(start, stop), minlength=len(others))
                    start = stop
                found = np.flatnonzero(common)
                return np.full(len(found), item), found, common[found]
            own = np.repeat(np.arange(item, end), before[edges[item + 1:end + 1]] - before[edges[item:end]])
            keys = np.sort(own * len(others) + met(edges[item], edges[end]))
            ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True)) if len(keys) else np.zeros(0, np.int64)
            return *np.divmod(keys[ends], len(others)), np.diff(ends, prepend=-1)

        item = 0
        while item < len(names):
            end = max(item + 1, np.searchsorted(before[edges], before[edges[item]] + AT_ONCE, side="right") - 1)
            a, b, common = counted(item, end)
            apart = names[a] != others[b]
            a, b, common = a[apart], b[apart], common[apart]
            yield best_partners(n, names[a], others[b], common, common / (fans[a] + other_fans[b] - common))
            item = end

    return kernel


def best_partners(n: int, a: np.ndarray, b: np.ndarray, common: np.ndarray, similarity: np.ndarray) -> pa.RecordBatch:
    """The ``n`` best rows of each run of equal ``a``."""
    edges = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1], [True]])) if len(a) else np.zeros(1, np.int64)
    bars = np.zeros(len(edges) - 1)
    for k in np.flatnonzero(np.diff(edges) > n).tolist():
        bars[k] = np.partition(similarity[edges[k]:edges[k + 1]], -n)[-n]
    kept = np.flatnonzero(similarity >= np.repeat(bars, np.diff(edges)))
    kept = kept[np.lexsort((b[kept], -common[kept], -similarity[kept], a[kept]))]
    kept = kept[np.arange(len(kept)) - np.searchsorted(a[kept], a[kept]) < n]
    return pa.RecordBatch.from_arrays([pa.array(column[kept]) for column in (a, b, common, similarity)], ["item_id", "neighbor_id", "common", "similarity"])
