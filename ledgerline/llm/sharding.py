"""Sharding of documents by best-fit-decreasing bin packing of groups that stay together.

Documents with equal texts form a group. Groups are sorted by size and each enters the shard
with the least remaining room that still holds it, found in a balanced search tree. Only
groups of more than a small share of a shard are placed one by one; the many small ones are
first bundled by hash into a fixed number of bundles, so that the driver sorts a bounded
list however many documents there are.
"""

from __future__ import annotations

import random
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.ranks import with_rank
from ledgerline.session import materialize

#: A group above a shard's bytes / LARGE is placed by itself: at most shards * LARGE groups.
LARGE = 512
#: Bundles of small groups for each shard.
BUNDLES = 1024


class Node(NamedTuple):
    key: tuple[int, int]
    weight: float
    left: Node | None
    right: Node | None


def split(tree: Node | None, key: tuple[int, int]) -> tuple[Node | None, Node | None]:
    """Keys below ``key``, and the others."""
    if tree is None:
        return None, None
    if tree.key < key:
        below, rest = split(tree.right, key)
        return tree._replace(right=below), rest
    below, rest = split(tree.left, key)
    return below, tree._replace(left=rest)


def join(a: Node | None, b: Node | None) -> Node | None:
    """One tree of two, where every key of ``a`` is below those of ``b``."""
    if a is None or b is None:
        return a or b
    if a.weight < b.weight:
        return a._replace(right=join(a.right, b))
    return b._replace(left=join(a, b.left))


def least(tree: Node) -> tuple[int, int]:
    while tree.left is not None:
        tree = tree.left
    return tree.key


def best_fit_decreasing(sizes: list[int], capacity: int, most: int | None = None) -> list[int] | None:
    """The bin of each size (sorted, largest first), or None if more than ``most`` bins are needed.

    Open bins stand in a search tree by (remaining room, bin), kept balanced by random weights.
    """
    draw, tree, bins, out = random.Random(0), None, 0, []
    for size in sizes:
        below, fitting = split(tree, (size, -1))
        if fitting is None:
            if size > capacity or bins == most:
                return None
            room, place, bins = capacity, bins, bins + 1
        else:
            room, place = least(fitting)
            _, fitting = split(fitting, (room, place + 1))
        out.append(place)
        lower, upper = split(join(below, fitting), (room - size, place))
        tree = join(join(lower, Node((room - size, place), draw.random(), None, None)), upper)
    return out


def even_bins(sizes: list[int], shards: int) -> list[int]:
    """Bins for ``shards`` shards: sizes (sorted, largest first) above an even share get one each.

    The others share the remaining shards, at the least capacity with which best fit needs no more.
    """
    alone, rest = 0, sum(sizes)
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) > rest:
        rest -= sizes[alone]
        alone += 1
    return [*range(alone), *(alone + b for b in fitted_bins(sizes[alone:], shards - alone))]


def fitted_bins(sizes: list[int], shards: int) -> list[int]:
    """Bins of the least capacity with which best fit needs no more than ``shards``."""
    low = max(-(-sum(sizes) // shards), max(sizes, default=0))
    high = low + max(sizes, default=0)
    best = best_fit_decreasing(sizes, high, shards)
    while best is None:
        high *= 2
        best = best_fit_decreasing(sizes, high, shards)
    while low < high and high - low > sum(sizes) // shards // 10_000:
        middle = (low + high) // 2
        if (found := best_fit_decreasing(sizes, middle, shards)) is None:
            low = middle + 1
        else:
            best, high = found, middle
    return best


def shard_documents(docs: DataFrame, shards: int | None = None, capacity: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into a shard; documents with equal texts share one.

    Give ``shards`` for that many shards of nearly equal bytes, or ``capacity`` (bytes) for as
    few shards of that capacity as best fit needs; a larger group is an error there. Returns
    the id, size (bytes of the text plus 1), text_crc32, shard and slot, the place in the
    shard from 0 without gaps. A null text counts as an empty one. Repeated rows and null ids
    are placed like others; an empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("_group"))
    rows = materialize(rows, "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    shard_bytes = capacity or -(-total // shards)
    expected = max(1, -(-total // max(1, shard_bytes)))
    large = F.col("bytes") * LARGE > shard_bytes
    bundle = F.pmod(F.xxhash64("_group"), F.lit(expected * BUNDLES))
    groups = materialize(rows.groupBy("_group").agg(F.sum("size").alias("bytes")).select("_group", "bytes", F.when(~large, bundle).alias("_bundle")), "groups")
    items = groups.where("_bundle is null").select("_group", "_bundle", "bytes").union(groups.where("_bundle is not null").groupBy("_bundle").agg(F.sum("bytes").alias("bytes")).select(F.lit(None).cast("binary"), "_bundle", "bytes"))
    items = sorted(items.collect(), key=lambda r: (-r.bytes, r._bundle or 0, r._group or b""))
    sizes = [r.bytes for r in items]
    bins = best_fit_decreasing(sizes, capacity) if capacity else even_bins(sizes, shards)
    if bins is None:
        raise ValueError(f"a group of {sizes[0]} bytes is larger than the capacity of {capacity}")
    placed = list(zip(items, bins, strict=True))
    alone = spark.createDataFrame([(bytes(r._group), b) for r, b in placed if r._group is not None], "_group binary, _alone int")
    bundled = spark.createDataFrame([(r._bundle, b) for r, b in placed if r._group is None], "_bundle long, _bundled int")
    # Both lists are bounded by the number of shards, so they can be sent to every task.
    found = rows.join(F.broadcast(alone), "_group", "left").withColumn("_bundle", bundle).join(F.broadcast(bundled), "_bundle", "left")
    found = found.select(id_col, "size", "text_crc32", F.coalesce("_alone", "_bundled").alias("shard"))
    return with_rank(materialize(found, "shards"), ["shard"], [id_col, "size", "text_crc32"], "slot").select(id_col, "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
