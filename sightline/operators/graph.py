"""Connected components of an undirected graph held as DataFrames.

Each round every vertex takes the smallest label among itself and its
neighbours, offers it to its current root, and then jumps to its root's root,
so the number of rounds grows with the logarithm of a component's size. The
edges are written once and the labels once a round to the session's shared
folder: lineage stays one round long, and a lost executor costs one round at
most. Rounds go on until no label changes.

Ids and labels compress so well that their files look small enough to broadcast,
so every join here asks for a merge join, which holds no table in the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import stored


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices`` has a column ``id`` (bigint); ``edges`` has ``src`` and ``dst``.
    Returns ``id, component``; a vertex without edges is its own component.
    """
    links = edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    both = stored(links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(), "edges")
    linked = both.select(F.col("src").alias("id")).distinct()
    labels = stored(linked.withColumn("label", F.col("id")), "labels")
    changed = True
    while changed:
        offered = both.join(labels.withColumnRenamed("id", "src").hint("merge"), "src").select(F.col("dst").alias("id"), "label")
        best = labels.unionByName(offered).groupBy("id").agg(F.min("label").alias("best"))
        with_root = best.join(labels.hint("merge"), "id")
        hooked = (
            with_root.select("id", F.col("best").alias("label"))
            .unionByName(with_root.select(F.col("label").alias("id"), F.col("best").alias("label")))
            .groupBy("id")
            .agg(F.min("label").alias("label"))
        )
        roots = hooked.select(F.col("id").alias("root"), F.col("label").alias("root_label"))
        jumped = hooked.join(roots.hint("merge"), hooked["label"] == roots["root"], "left").select(
            "id", F.least(F.col("label"), F.coalesce("root_label", F.col("label"))).alias("label")
        )
        after = stored(jumped, "labels")
        moved = after.join(labels.withColumnRenamed("label", "old").hint("merge"), "id").filter(F.col("label") != F.col("old"))
        changed = not moved.isEmpty()
        labels = after
    return (
        vertices.select("id").distinct().join(labels.hint("merge"), "id", "left")
        .select("id", F.coalesce("label", "id").alias("component"))
    )
