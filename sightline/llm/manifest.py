"""A Merkle manifest of a table: one digest for the whole, and a proof for every row.

Rows are the leaves of one tree per group, in order; the trees' roots are the
leaves of a last tree. Nodes have labels (level, number), which put children
before their parents. In a sweep by ascending label, a priority queue hands each
digest on to the node's parent. A second sweep in reverse hands every node the
siblings that lead from its parent to the root, and adds its own.

A task sweeps 256 leaves, so its queue and its proofs stay small. Digests for
parents above travel through Spark's shuffle, which sorts them by label and
spills them to disk: it is the external part of the queue. Each such round
leaves one node in 256, so even very large groups take few rounds.

Digests are SHA-256 in lower-case hex; the digest of several is that of their
texts joined.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.operators.positions import numbered
from sightline.session import stored

RUN = 16
LEVELS = 2
BLOCK = RUN**LEVELS
PROOF = "array<struct<before:string,after:string>>"
PROOF_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
NODES = "tree string, place long, members long, leaf string"

Proof = list[dict[str, str]]


def row_digest(*columns: Column) -> Column:
    """Digest of a row: '-' for a null, else the value's length in bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def siblings_digest(proof: Column) -> Column:
    """Digest of all digests in a proof, from the leaf's level to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda p: F.concat(p.before, p.after)), ""), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it equals the true root only for the true leaf."""
    return F.aggregate(proof, leaf, lambda node, p: F.sha2(F.concat(p.before, node, p.after), 256))


def height(members: int) -> int:
    """Levels of a block in a tree of so many leaves: full, or as many as lead to a single node."""
    levels = 0
    while levels < LEVELS and members > RUN**levels:
        levels += 1
    return levels


def sweep_up(leaves: list[str], levels: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """The block's top digest, and what every inner node received, by ascending label."""
    queue = [(1, k // RUN, k, leaf) for k, leaf in enumerate(leaves)]
    nodes = []
    while queue[0][0] <= levels:
        level, number = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, number):
            children.append(heapq.heappop(queue)[3])
        nodes.append((level, number, children))
        heapq.heappush(queue, (level + 1, number // RUN, number, sha256("".join(children).encode()).hexdigest()))
    return queue[0][3], nodes


def sweep_down(nodes: list[tuple[int, int, list[str]]], levels: int, above: Proof) -> list[Proof]:
    """The proofs of the block's leaves, given that of its top."""
    proofs = {(levels, 0): above}
    for level, number, children in reversed(nodes):
        onward = proofs.pop((level, number))
        for k in range(len(children)):
            own = {"before": "".join(children[:k]), "after": "".join(children[k + 1 :])}
            proofs[level - 1, number * RUN + k] = [own, *onward]
    return [proofs[0, k] for k in range(len(proofs))]


def top_of(block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    members, place = block.column("members")[0].as_py(), block.column("place")[0].as_py()
    top, _ = sweep_up(block.column("leaf").to_pylist(), height(members))
    return pa.table({"tree": block.column("tree")[:1], "place": [place // BLOCK], "members": [-(-members // BLOCK)], "leaf": [top]})


def proofs_of(block: pa.Table, above: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    levels = height(block.column("members")[0].as_py())
    _, nodes = sweep_up(block.column("leaf").to_pylist(), levels)
    proofs = sweep_down(nodes, levels, above.column("proof")[0].as_py())
    same = lambda name: pa.repeat(above.column(name)[0], len(block))
    for name in ("subroot", "root"):
        block = block.append_column(name, same(name))
    return block.append_column("proof", pa.array(proofs, PROOF_TYPE))


def proven(nodes: DataFrame, members: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with ``subroot, root, proof``; ``finish`` gives them for the tops of the trees."""
    own = F.expr(f"place div {BLOCK}")
    tops = stored(nodes.select("tree", "place", "members", "leaf").groupBy("tree", own).applyInArrow(top_of, NODES), "nodes")
    above = finish(tops) if members <= BLOCK else proven(tops, -(-members // BLOCK), finish)
    above = stored(above.select("tree", "place", "subroot", "root", "proof"), "proofs")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    return nodes.groupBy("tree", own).cogroup(above.groupBy("tree", "place")).applyInArrow(
        proofs_of, f"{types}, subroot string, root string, proof {PROOF}")


def most_members(nodes: DataFrame) -> int:
    return nodes.agg(F.max("members")).first()[0] or 0


def prove(rows: DataFrame) -> DataFrame:
    """Proofs for a table with ``doc_id, source, leaf`` and any columns to keep.

    ``leaf`` is the digest of a row. The rows of a source are in the order of
    ``doc_id``, then ``leaf``, nulls first, and so are the sources; a null source
    is one of its own. Adds ``subroot`` (of the source), ``root`` (of the table)
    and ``proof``, the digests before and after the row's own on every level.
    An empty table gives no rows. Repeated rows each get their own proof.
    """

    def table_root(tops: DataFrame) -> DataFrame:
        return tops.select("tree", "place", F.col("leaf").alias("root"), F.lit(None).cast("string").alias("subroot"), F.array().cast(PROOF).alias("proof"))

    def source_roots(tops: DataFrame) -> DataFrame:
        sources = numbered(tops.select(F.lit("").alias("whole"), F.col("tree").alias("source_key"), "leaf"), ["whole"], ["source_key"])
        sources = sources.withColumnRenamed("whole", "tree")
        found = proven(sources, most_members(sources), table_root)
        return found.select(F.col("source_key").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("leaf").alias("subroot"), "root", "proof")

    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    leaves = stored(rows.select(key, F.col("doc_id").alias("doc_order"), "leaf", kept), "leaves")
    leaves = numbered(leaves, ["tree"], ["doc_order", "leaf"]).select("tree", "place", "members", "leaf", "row")
    return proven(leaves, most_members(leaves), source_roots).select("row.*", "subroot", "root", "proof")
