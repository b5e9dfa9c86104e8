"""Even shards of whole groups, by best fit in descending order of size.

Documents with equal texts form a group that stays together. The largest group
is placed first, each one into the shard with the least room that still takes
it. Groups of one size are interchangeable and go on filling the same shard, so
the order can be worked through per size instead of per group, with the same
result. Only the number of groups of every size reaches the driver: sizes below
any m are fewer than m and those above it fewer than the bytes divided by m, so
at most twice the root of all bytes, however many documents there are.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.positions import numbered
from sightline.session import stored

HEADER_BYTES = 8
#: A group with more than this part of all rows is joined apart: there are fewer than 1 / OFTEN of them.
OFTEN = 0.001
PLAN = "bytes long, first long, last long, shard int"


class RoomTree:
    """Shards by free room, in a balanced tree of two levels whose leaves split when full."""

    LEAF = 512

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = []
        self.highest: list[tuple[int, int]] = []

    def put(self, room: int, shard: int) -> None:
        if not self.leaves:
            self.leaves, self.highest = [[(room, shard)]], [(room, shard)]
            return
        k = min(bisect_left(self.highest, (room, shard)), len(self.leaves) - 1)
        leaf = self.leaves[k]
        insort(leaf, (room, shard))
        if len(leaf) > self.LEAF:
            self.leaves[k : k + 1] = leaf[: self.LEAF // 2], leaf[self.LEAF // 2 :]
            self.highest.insert(k, leaf[self.LEAF // 2 - 1])
            k += 1
        self.highest[k] = self.leaves[k][-1]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Removes and returns the shard with the least room of at least ``size``."""
        k = bisect_left(self.highest, (size, -1))
        if k == len(self.leaves):
            return None
        leaf = self.leaves[k]
        found = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.highest[k] = leaf[-1]
        else:
            del self.leaves[k], self.highest[k]
        return found


def best_fit_decreasing(groups: list[tuple[int, int]], capacity: int) -> list[tuple[int, int, int, int]]:
    """Places groups, given as (size, how many) by falling size, into shards of ``capacity``.

    Returns (size, first, last, shard): which of the groups of a size, counted
    from 0, a shard takes. A group larger than the capacity gets its own shard.
    """
    tree, opened, plan = RoomTree(), 0, []
    for size, count in groups:
        placed = 0
        while placed < count:
            found = tree.take_tightest(size)
            if found is None:
                found, opened = (max(capacity, size), opened), opened + 1
            room, shard = found
            taken = min(count - placed, room // size)
            plan.append((size, placed, placed + taken - 1, shard))
            placed += taken
            tree.put(room - taken * size, shard)
    return plan


def fair_capacity(groups: list[tuple[int, int]], shards: int) -> int:
    """The size of each shard if the rest is shared evenly after groups too large for that got their own."""
    left, total = shards, sum(size * count for size, count in groups)
    for size, count in groups:
        for _ in range(count):
            if left <= 1 or size * left <= total:
                return max(1, -(-total // left))
            left, total = left - 1, total - size
    return max(1, -(-total // left))


def even_plan(groups: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """The placement with the smallest capacity found for which ``shards`` shards are enough."""
    fair = fair_capacity(groups, shards)
    fits = lambda plan: max((shard for *_, shard in plan), default=0) < shards
    low, extra = 0, max(1, fair >> 20)
    plan = best_fit_decreasing(groups, fair)
    if fits(plan):
        return plan
    while not fits(plan := best_fit_decreasing(groups, fair + extra)):
        low, extra = extra, extra * 2
    # Halve the doubt down to an eighth of the last step; the plan at hand always fits.
    for _ in range(3 if extra > 8 else 0):
        middle = (low + extra) // 2
        tried = best_fit_decreasing(groups, fair + middle)
        if fits(tried):
            plan, extra = tried, middle
        else:
            low = middle
    return plan


def place_documents(docs: DataFrame, shards: int = 24, capacity: int | None = None) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row of ``doc_id, text``.

    A row's size is its text in UTF-8 plus 8 bytes; a null text equals an empty
    one. With ``capacity``, shards hold at most that many bytes and as few of
    them as best fit needs are used; otherwise there are ``shards`` of nearly
    equal size. ``slot`` numbers the rows of a shard by ascending ``doc_id``.
    Equal texts share a shard, so copies above the size of a shard fill their
    own and make it larger than the others.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(HEADER_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
    ), "sizes")
    copies = stored(rows.groupBy("digest", "size").agg(F.count(F.lit(1)).alias("n")).select("digest", "n", (F.col("size") * F.col("n")).alias("bytes")), "groups")
    sizes = [(r.bytes, r.n) for r in copies.groupBy("bytes").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("bytes")).collect()]
    plan = best_fit_decreasing(sizes, capacity) if capacity else even_plan(sizes, shards)
    table = rows.sparkSession.createDataFrame(plan, PLAN)
    groups = numbered(copies, ["bytes"], ["digest"]).join(table, "bytes").filter("place between first and last").select("digest", "n", "shard")
    groups = stored(groups, "placed")
    least = OFTEN * rows.count()
    frequent, others = F.broadcast(groups.filter(F.col("n") > least)), groups.filter(F.col("n") <= least)
    placed = rows.join(frequent, "digest").unionByName(rows.join(frequent, "digest", "left_anti").join(others, "digest"))
    return numbered(placed.select(*rows.columns, "shard"), ["shard"], ["doc_id", "digest"]).select(
        "doc_id", "size", "text_crc32", "shard", F.col("place").alias("slot"))
