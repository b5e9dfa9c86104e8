"""Near-duplicate documents by an exact Jaccard join on word shingles.

1. Every shingle's document frequency comes from totals over all blocks of
   text. Shingles that one document alone holds cannot be shared, so a document
   with too few shared ones links with nothing and leaves here: in most corpora
   nearly all do.
2. Documents with equal sets are one class from then on.
3. One global order of the shingles, rarest first, serves two ends. Two sets
   similar enough share a shingle among their first few (prefix filter), which
   gives the pairs to compare. And the order is cut vertically into fragments:
   overlaps are counted in each fragment separately and summed per pair.
4. Of the classes that share a prefix shingle, each is compared with the
   smallest first. Those found alike form components; only pairs from different
   components are compared after that. A group of many near copies costs a few
   comparisons a member instead of all its pairs, and no link that could join
   two components is left out.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from sightline.llm.blocks import SENT, add_up, in_blocks, received, rows_of, send, with_totals
from sightline.llm.words import WordNumbers, lower_words, shingles
from sightline.operators.graph import connected_components
from sightline.session import stored

FRAGMENTS = 8
#: Order keys: 5 bits for the frequency class, 58 for the shingle.
CLASS_BITS = 58


def shingle_sets(table: pa.Table, size: int) -> list[tuple[int | None, np.ndarray]]:
    numbers = WordNumbers()
    return [(doc_id, shingles(numbers.of(lower_words(text)), size)) for doc_id, text in rows_of(table)]


def send_shingles(size: int, bits: int) -> Callable[[pa.Table], pa.Table]:
    def work(table: pa.Table) -> pa.Table:
        keys, counts = np.unique(np.concatenate([s for _, s in shingle_sets(table, size)]), return_counts=True)
        return send(table.column("block")[0].as_py(), keys, counts, bits, wide=False)

    return work


def keep_shared(size: int, percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Per document its number of shingles and, if enough of them are shared, the set in global order."""

    def work(table: pa.Table, totals: pa.Table) -> pa.Table:
        sets = shingle_sets(table, size) if table.num_rows else []
        keys = np.unique(np.concatenate([s for _, s in sets])) if sets else np.zeros(0, np.uint64)
        frequency = received(totals)
        ordered, prints = [], []
        for _, grams in sets:
            found = frequency[np.searchsorted(keys, grams)]
            if len(grams) and 100 * int((found > 1).sum()) >= percent * len(grams):
                classes = np.minimum(np.ceil(np.log2(found)), 31).astype(np.uint64)
                order = np.sort((classes << np.uint64(CLASS_BITS)) | (grams >> np.uint64(64 - CLASS_BITS))).astype(np.int64)
                ordered.append(order)
                prints.append(xxh3_128_digest(order.tobytes()))
            else:
                ordered.append(None)
                prints.append(None)
        return pa.table({
            "doc_id": pa.array([d for d, _ in sets], pa.int64()), "n_shingles": pa.array([len(s) for _, s in sets], pa.int64()),
            "print": pa.array(prints, pa.binary()), "grams": pa.array(ordered, pa.list_(pa.int64())),
        })

    return work


def overlaps(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """``a, b, shared`` for every pair, counted by fragment of the global order and summed."""
    cuts = [F.avg(F.element_at("grams", F.ceil(F.size("grams") * k / FRAGMENTS).cast("int"))) for k in range(1, FRAGMENTS)]
    bounds = [-1, *sorted(int(cut or 0) for cut in classes.agg(*cuts).first()), (1 << 63) - 1]
    parts = [F.expr(f"filter(grams, g -> g > {low} and g <= {high})") for low, high in zip(bounds, bounds[1:])]
    fragments = classes.select("id", F.posexplode(F.array(*parts)).alias("fragment", "part")).filter(F.size("part") > 0)
    left = fragments.select(F.col("id").alias("a"), "fragment", F.col("part").alias("part_a"))
    right = fragments.select(F.col("id").alias("b"), "fragment", F.col("part").alias("part_b"))
    return (
        pairs.join(left, "a").join(right, ["b", "fragment"])
        .select("a", "b", F.size(F.array_intersect("part_a", "part_b")).alias("partial"))
        .groupBy("a", "b").agg(F.sum("partial").alias("shared"))
    )


def similar(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shared shingles are at least ``percent`` of their union."""
    sizes = classes.select("id", F.size("grams").alias("size"))
    sized = (
        overlaps(pairs, classes)
        .join(sizes.select(F.col("id").alias("a"), F.col("size").alias("size_a")), "a")
        .join(sizes.select(F.col("id").alias("b"), F.col("size").alias("size_b")), "b")
    )
    return sized.filter(100 * F.col("shared") >= percent * (F.col("size_a") + F.col("size_b") - F.col("shared"))).select(
        F.col("a").alias("src"), F.col("b").alias("dst"))


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar enough if this is the first shingle in order that both
    have: they share no more than either has ``left`` from here on."""
    most = F.least(f"{a}.left", f"{b}.left")
    return 100 * most >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size") - most)


def link_classes(classes: DataFrame, percent: int) -> DataFrame:
    """``id, component`` for classes ``id, grams`` (sets in global order, distinct)."""
    n = F.size("grams")
    prefix = n - F.ceil(n * percent / 100).cast("int") + 1
    heads = stored(
        classes.select("id", n.alias("size"), F.posexplode(F.slice("grams", F.lit(1), prefix)).alias("place", "gram"))
        .filter(F.col("gram") >= 1 << CLASS_BITS)
        .select("gram", F.struct("id", "size", (F.col("size") - F.col("place")).alias("left")).alias("own")), "prefixes")
    first = heads.groupBy("gram").agg(F.min("own").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    pairs = (
        heads.join(first, "gram").filter((F.col("own.id") != F.col("first.id")) & may_link("own", "first", percent))
        .select(F.col("own.id").alias("a"), F.col("first.id").alias("b")).distinct()
    )
    links = stored(similar(pairs, classes, percent), "links")
    found = connected_components(classes.select("id"), links)

    placed = heads.join(found, F.col("own.id") == F.col("id")).drop("id")
    mixed = (
        placed.groupBy("gram").agg(F.min("component").alias("main"), F.max("component").alias("other"))
        .filter("main != other").select("gram", "main")
    )
    placed = stored(placed.join(mixed, "gram"), "prefixes")
    aside = placed.filter("component != main").select("gram", F.col("own").alias("far"), F.col("component").alias("far_component"))
    apart = (
        placed.join(aside, "gram")
        .filter(F.col("component") != F.col("far_component"))
        .filter((F.col("component") == F.col("main")) | (F.col("component") < F.col("far_component")))
        .filter(may_link("own", "far", percent))
        .select(F.least("own.id", "far.id").alias("a"), F.greatest("own.id", "far.id").alias("b")).distinct()
    )
    more = similar(apart, classes, percent)
    return connected_components(classes.select("id"), links.union(more))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are similar.

    Two documents link when their shared shingles are at least ``percent`` of
    the union of both sets. Returns one row per row of ``docs``: ``doc_id,
    n_shingles, component_id``, the last being the smallest ``doc_id``
    reachable by links. Words are split at ASCII white space with A-Z in lower
    case; fewer words than ``size`` count as one shingle; a text without words,
    or a null one, links with nothing. A row without ``doc_id`` has no id to
    be grouped by and returns a null component. Rows that share an id link by
    their own texts, and all return the smallest component any of them is in.
    """
    blocks, bits = in_blocks(docs)
    totals = add_up(blocks.groupBy("block").applyInArrow(send_shingles(size, bits), SENT), wide=False)
    sets = stored(with_totals(
        blocks, totals, keep_shared(size, percent), "doc_id long, n_shingles long, print binary, grams array<long>"), "shingles")
    shared = sets.filter("print is not null and doc_id is not null")
    members = shared.groupBy("print").agg(F.min("doc_id").alias("smallest"))
    # Ids ascend with the smallest document, so that copies first meet the oldest text of their group.
    ordered = members.repartitionByRange("smallest").sortWithinPartitions("smallest", "print")
    members = stored(ordered.withColumn("id", F.monotonically_increasing_id()), "classes")
    classes = stored(
        shared.join(members, "print").filter("doc_id = smallest").dropDuplicates(["id"]).select("id", "grams"), "classes")
    found = members.join(link_classes(classes, percent), "id").select("print", "smallest", "component")
    named = found.groupBy("component").agg(F.min("smallest").alias("component_id"))
    grouped = found.join(named, "component").select("print", "component_id")
    placed = shared.select("doc_id", "print").join(grouped, "print").groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return sets.join(placed, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
