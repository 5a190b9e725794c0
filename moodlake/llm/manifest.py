"""A Merkle manifest of a table: one root digest, and a proof for every row.

Rows are leaves, ordered within their group.  Every two consecutive nodes are hashed
into a parent until one is left, the group's subroot; the subroots, in order of their
groups, are hashed into the root in the same way.

Trees are worked through *forward in time*.  Nodes carry labels (level, place) in an
order in which children come before parents.  A priority queue ordered by label hands
each digest on to the node that needs it next, so no node ever looks up another one.
A second sweep in reverse order hands the digests beside a parent's path down to its
children, which leaves every leaf with its proof.  Blocks of consecutive nodes go
through the queue in one task each; between blocks, Spark's shuffle is the queue.

Digests are lower-case hexadecimal SHA-256.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.session import run_dir, write_stage

LEVELS = 11           # levels of a tree that one task builds: 2,048 nodes of its lowest
DIGEST = 64           # characters of a digest


def field(value: Column | str) -> Column:
    """A value as its length in UTF-8 bytes, a colon and its text; ``-`` for NULL."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*fields: str) -> Column:
    """Digest of a row's fields."""
    return F.sha2(F.concat(*map(field, fields)), 256)


def _parent(digests: str) -> str:
    return sha256(digests.encode()).hexdigest()


def _forward(block: pa.Table, height: int) -> list[list[str]]:
    """Digests of every level above a block's nodes, themselves first.

    A whole tree ends at its only node, a part of a larger one after ``height`` levels.
    """
    digests, top = block["digest"].to_pylist(), block["whole"][0].as_py()
    queue = [(0, place, digest) for place, digest in enumerate(digests)]
    levels: list[list[str]] = [[]]
    while queue:
        level, place, digest = heapq.heappop(queue)
        if level == len(levels):
            levels.append([])
        levels[level].append(digest)
        if place % 2 == 0 and queue and queue[0][:2] == (level, place + 1):
            digest += queue[0][2]
            levels[level].append(heapq.heappop(queue)[2])
        elif top and place == 0:
            break
        if level < height:
            heapq.heappush(queue, (level + 1, place // 2, _parent(digest)))
    return levels


def _backward(levels: list[list[str]], above: str) -> list[str]:
    """The proof of every lowest node: for each level up to the root, ``l`` or ``r`` and
    the digest beside it on that side, or ``-`` where there is none.

    ``above`` is the proof of the topmost node.
    """
    proofs = [above]
    for nodes in levels[-2::-1]:
        proofs = [(("r" if place % 2 == 0 else "l") + nodes[place ^ 1] if place ^ 1 < len(nodes) else "-")
                  + proofs[place // 2] for place in range(len(nodes))]
    return proofs


def _climb(block: pa.Table, height: int) -> pa.Table:
    """The topmost node above one block."""
    block = block.sort_by("place")
    digest = _forward(block, height)[-1][0]
    return block.slice(0, 1).select(["tree", "block", "nodes"]).append_column("digest", pa.array([digest]))


def _descend(block: pa.Table, above: pa.Table, height: int) -> pa.Table:
    """Every node of one block with its proof; ``above`` holds what its topmost node got."""
    block = block.sort_by("place")
    levels = _forward(block, height)
    got = above.to_pylist()[0] if above.num_rows else {"subroot": "", "root": levels[-1][0], "proof": ""}
    got = {name: [got[name]] * block.num_rows for name in ("subroot", "root")} | {
        "proof": _backward(levels, got["proof"])}
    block = block.drop_columns(["block", "nodes", "whole"])
    for name, values in got.items():
        block = block.append_column(name, pa.array(values, pa.string()))
    return block


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return (nodes.withColumn("block", F.shiftright("place", LEVELS))
            .withColumn("whole", F.col("nodes") <= 1 << LEVELS))


def forward(nodes: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of every level of the trees, lowest first, and (tree, digest) of their roots.

    ``nodes`` has ``tree``, ``place`` (from 0, without gaps in a tree), ``digest`` and
    ``nodes``, the number of nodes in the tree; other columns stay with the nodes.
    """
    levels, roots, height = [], None, LEVELS
    while nodes is not None:
        levels.append(_in_blocks(nodes))
        tops = write_stage(
            levels[-1].select("tree", "block", "place", "digest", "nodes", "whole").groupBy("tree", "block")
            .applyInArrow(lambda block: _climb(block, height), "tree long, block long, nodes long, digest string"), f"{folder}/{len(levels)}")
        whole = F.col("nodes") <= 1 << LEVELS
        done = tops.where(whole).select("tree", "digest")
        roots = done if roots is None else roots.unionByName(done)
        above = tops.where(~whole).select("tree", F.col("block").alias("place"), "digest",
                                          F.shiftright(F.col("nodes") + (1 << LEVELS) - 1, LEVELS).alias("nodes"))
        nodes = None if above.isEmpty() else above
    return levels, roots


def backward(levels: list[DataFrame], above: DataFrame | None, folder: str) -> DataFrame:
    """The lowest nodes with ``subroot``, ``root`` and ``proof``.

    ``above`` has these three for each ``tree`` that is itself a leaf of a larger one.
    """
    spark, height = levels[0].sparkSession, LEVELS
    known = spark.createDataFrame([], "tree long, place long, subroot string, root string, proof string")
    for number, blocks in reversed(list(enumerate(levels))):
        handed = known.select("tree", F.col("place").alias("block"), "subroot", "root", "proof")
        if above is not None:
            ended = blocks.where("whole AND place = 0").select("tree", "block").join(above, "tree")
            handed = handed.unionByName(ended)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema
                           if f.name not in ("block", "nodes", "whole"))
        known = (blocks.groupBy("tree", "block").cogroup(handed.groupBy("tree", "block"))
                 .applyInArrow(lambda block, above: _descend(block, above, height),
                               f"{schema}, subroot string, root string, proof string"))
        if number:
            known = write_stage(known, f"{folder}/proofs{number}")
    return known


def placed(rows: DataFrame, group: list[str], order: list[str], path: str) -> DataFrame:
    """``rows`` with ``place``, their rank from 0 in their group, and ``nodes``, the group's size.

    Rows are sorted across tasks, so a group can be larger than any of them; each
    task's rows are then numbered after those of the group's earlier tasks.
    """
    running = F.monotonically_increasing_id()
    stored = write_stage(rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
                         .withColumn("_id", running), path)
    part = F.shiftright("_id", 33)
    parts = stored.groupBy(*group, part.alias("_part")).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy(*group)
    earlier = everything.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*(F.col(c).alias(f"_{c}") for c in group), "_part", "_first",
                         F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"),
                         F.sum("n").over(everything).alias("nodes"))
    same = part == F.col("_part")
    for column in group:
        same = same & F.col(column).eqNullSafe(F.col(f"_{column}"))
    return (stored.join(parts, same)
            .select(*rows.columns, (F.col("_id") - F.col("_first") + F.col("_before")).alias("place"), "nodes"))


def manifest(rows: DataFrame, key: str, group: str, fields: list[str]) -> DataFrame:
    """(key, leaf, subroot, root, proof) of every row.

    Leaves are the digests of ``fields``, in order of ``key`` within their ``group``;
    NULLs come first, and repeated keys are ordered by digest.  ``proof`` is the path
    from the leaf through its subroot to the root, as ``fold`` reads it.
    """
    folder = run_dir(rows.sparkSession, "manifest")
    leaves = placed(rows.select(F.col(key).alias("key"), F.col(group).alias("group"), leaf(*fields).alias("digest")),
                    ["group"], ["key", "digest"], f"{folder}/leaves")
    trees = (placed(leaves.where("place = 0").select("group"), [], ["group"], f"{folder}/groups")
             .select(F.col("group").alias("_group"), F.col("place").alias("tree"), F.col("nodes").alias("trees")))
    nodes = write_stage(leaves.join(trees, F.col("group").eqNullSafe(F.col("_group")))
                        .select("tree", "trees", "place", "nodes", "key", "digest"), f"{folder}/nodes")
    levels, subroots = forward(nodes.drop("trees"), f"{folder}/below")
    trees = nodes.where("place = 0").select("tree", "trees")
    top, _ = forward(subroots.join(trees, "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "digest",
        F.col("trees").alias("nodes")), f"{folder}/above")
    above = write_stage(backward(top, None, f"{folder}/above").select(
        F.col("place").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), f"{folder}/subroots")
    return backward(levels, above, f"{folder}/below").select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof")


def siblings(proof: str) -> Iterator[tuple[str, str]]:
    """(side, digest) of every level of a proof; side ``-`` has no digest."""
    at = 0
    while at < len(proof):
        side = proof[at]
        end = at + 1 + (DIGEST if side != "-" else 0)
        yield side, proof[at + 1:end]
        at = end


def _fold(digest: str, proof: str) -> str:
    for side, other in siblings(proof):
        digest = _parent(other + digest if side == "l" else digest + other)
    return digest


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to."""
    def folded(leaves: pd.Series, proofs: pd.Series) -> pd.Series:
        return pd.Series([_fold(*pair) for pair in zip(leaves, proofs)], dtype=object)

    return F.pandas_udf(folded, "string")(leaf, proof)


def verify(stored: DataFrame, rows: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """The manifest's rows with ``folded_root``, recomputed from ``rows`` as they are now,
    and ``verified``: whether that is the root.  Rows that are gone are not verified."""
    now = rows.select(F.col(key).alias("_key"), leaf(*fields).alias("_leaf"))
    return (stored.join(now, stored[key].eqNullSafe(now["_key"]), "left")
            .withColumn("folded_root", F.when(F.col("_leaf").isNotNull(), fold(F.coalesce("_leaf", "leaf"), "proof")))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
            .drop("_key", "_leaf"))


def proof_digest(proof: str) -> Column:
    """Digest of all digests of a proof, from the leaf's level up."""
    return F.sha2(F.regexp_replace(proof, "[lr-]", ""), 256)
