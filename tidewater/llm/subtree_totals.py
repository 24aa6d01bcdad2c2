"""Sums over the subtrees of a tree of any size and depth, by tree contraction.

Each round rakes the leaves, adding their sums to their parents, and compresses
chains: a node with one child is taken out, and its parent gets its sum and its
child.  Two neighbours of a chain never go in the same round; which of them goes is
read from one bit of the depth, another one each round.  So the number of rounds
grows with the logarithm of the depth and size, and every round is a few joins on
node numbers.  Then the rounds are undone in reverse: a node that was taken out
gets its own sum and the total of the child it had then.

Once a few thousand nodes are left, one task adds them up.

A node may have any number of children: they are only ever counted and added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import staged

FEW = 10_000  # nodes that one task adds up, less than a megabyte


def contract(tree: DataFrame, sums: list[str], bit: int) -> tuple[DataFrame, DataFrame]:
    """One round: the tree that is left, and the chain nodes that were taken out."""
    inner = F.col("parent").isNotNull()
    leaves = tree.where(inner & (F.col("kids") == 0))
    chain = tree.where(inner & (F.col("kids") == 1) & (F.shiftright("depth", bit) % 2 == 1))
    # The child of a node that may go stays, and so does the parent of a leaf.
    stays = chain.select(F.col("child").alias("node")).unionByName(leaves.select(F.col("parent").alias("node"))).distinct()
    removed = staged(chain.join(stays, "node", "left_anti").select("node", "parent", "child", *sums), "chain-nodes")

    def change(node: str, gone=False, parent=None, kids=0, child=None, summed=False):
        return F.struct(
            F.col(node).alias("node"), F.lit(gone).alias("gone"), F.lit(parent).cast("bigint").alias("to"),
            F.lit(kids).alias("fewer"), (F.lit(0) if child is None else child).cast("bigint").alias("swap"),
            *[(F.col(s) if summed else F.lit(0)).cast("bigint").alias(f"add_{s}") for s in sums])

    swapped = F.col("node").bitwiseXOR(F.col("child"))
    raked = leaves.select(F.inline(F.array(
        change("parent", kids=1, child=F.col("node"), summed=True), change("node", gone=True))))
    compressed = removed.select(F.inline(F.array(
        change("parent", child=swapped, summed=True), change("node", gone=True), change("child", parent=F.col("parent")))))
    changes = raked.unionByName(compressed).groupBy("node").agg(
        F.max("gone").alias("gone"), F.max("to").alias("to"), F.sum("fewer").alias("fewer"), F.bit_xor("swap").alias("swap"),
        *[F.sum(f"add_{s}").alias(f"add_{s}") for s in sums])
    left = tree.join(changes, "node", "left").where(~F.coalesce("gone", F.lit(False))).select(
        "node", F.coalesce("to", "parent").alias("parent"), "depth",
        (F.col("kids") - F.coalesce("fewer", F.lit(0))).alias("kids"),
        F.col("child").bitwiseXOR(F.coalesce("swap", F.lit(0))).alias("child"),
        *[(F.col(s) + F.coalesce(f"add_{s}", F.lit(0))).alias(s) for s in sums])
    return staged(left, "tree"), removed


def _few_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, *sums) from (depth, parent, node, *sums) of all nodes, deepest first."""
    batches = list(batches)
    if batches:
        table = pa.Table.from_batches(batches)
        _, parents, nodes, *columns = (column.to_pylist() for column in table.columns)
        place = {node: k for k, node in enumerate(nodes)}
        for k, parent in enumerate(parents):
            if parent is not None:
                for column in columns:
                    column[place[parent]] += column[k]
        yield pa.RecordBatch.from_arrays([pa.array(nodes), *map(pa.array, columns)], table.column_names[2:])


def subtree_totals(tree: DataFrame, sums: list[str]) -> DataFrame:
    """(node, *sums) of every node, with its whole subtree added up.

    ``tree`` has one row per node: ``node``, ``parent`` (null for a root), ``depth``
    (a root's is 0, others' is above their parent's), ``kids``, ``child`` (the
    exclusive or of its children's numbers, 0 for none) and the columns to sum.
    """
    bits = int(tree.agg(F.max("depth")).first()[0] or 1).bit_length()
    rounds, number = [], 0
    while tree.where("parent is not null").count() > FEW:
        left, removed = contract(tree, sums, number % bits)
        rounds.append((tree, removed))
        tree, number = left, number + 1
    deepest_first = tree.select("depth", "parent", "node", *sums).coalesce(1).sortWithinPartitions(F.desc("depth"))
    known = deepest_first.mapInArrow(_few_totals, "node bigint, " + ", ".join(f"{s} bigint" for s in sums))
    for before, removed in reversed(rounds):
        leaves = before.where("parent is not null and kids = 0").select("node", *sums)
        taken = removed.select(F.col("node").alias("above"), F.col("child").alias("node"), *[F.col(s).alias(f"own_{s}") for s in sums])
        itself = F.struct("node", *sums)
        above = F.struct(F.col("above").alias("node"), *[(F.col(s) + F.col(f"own_{s}")).alias(s) for s in sums])
        both = F.when(F.col("above").isNull(), F.array(itself)).otherwise(F.array(itself, above))
        known = known.unionByName(leaves).join(taken, "node", "left").select(F.inline(both))
    return known
