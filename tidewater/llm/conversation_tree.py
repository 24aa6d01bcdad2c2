"""The tree of shared beginnings of conversations, and what sharing them saves.

Conversations that start with the same turns share a path from the root.  A node
stands for one distinct sequence of first turns; its members are the conversations
that start with it.  A node is told by a 128-bit fingerprint of its turns and their
places, built from running sums, so a conversation of any length is dealt over many
tasks.  Totals over subtrees come from tree contraction.

``branched`` first derives conversations that share beginnings from ones that don't: every
conversation takes up to eight first turns from the one whose number is the next
multiple of five below.

Defined results: turns go by number (null first), then role, then text; null roles and
texts are empty; rows without a conversation id are left out; a conversation without
turns belongs to the root alone; an empty table gives no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import staged
from tidewater.llm.subtree_totals import subtree_totals

STRETCH_BITS = 8  # a task orders 256 turn numbers of a conversation at once
IDS_TOGETHER = 4096  # conversation ids in one piece of text
CROWD = 1000  # a parent of more than one in so many nodes is looked up by broadcast
BORROWED = 9  # conversations borrow fewer turns than this
FAMILY = 5  # conversations that borrow from the same one

BEFORE = Window.unboundedPreceding, -1
PARTS = ["p0", "p1", "p2", "p3"]


def numbered_turns(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turns as (conv_id, stretch, rank, digest, size), and (conv_id, stretch, before, turns) of each stretch of turns."""
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce(F.shiftright(F.col("turn").cast("bigint"), STRETCH_BITS), F.lit(-(1 << 60))).alias("stretch"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversation = Window.partitionBy("conv_id")
    stretches = turns.groupBy("conv_id", "stretch").count().select(
        "conv_id", "stretch", F.coalesce(F.sum("count").over(conversation.orderBy("stretch").rowsBetween(*BEFORE)), F.lit(0)).alias("before"),
        F.sum("count").over(conversation).alias("turns"))
    order = Window.partitionBy("conv_id", "stretch").orderBy(F.asc_nulls_first("turn"), "role", "text")
    content = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    ranked = turns.select("conv_id", "stretch", F.row_number().over(order).alias("rank"), content.alias("digest"),
                          F.octet_length("text").cast("bigint").alias("size"))
    return ranked, stretches


def branched(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, digest, size, ends): the turns of conversations that borrow their beginning.

    Conversation c takes the first h turns of conversation c - c % 5, h being the crc32
    of its number modulo 9, and goes on with its own turns after its first h.  Each
    also has a row for place 0, before its first turn; ``ends`` marks its last row.
    """
    ranked, stretches = numbered_turns(conversations)
    ranked, stretches = staged(ranked, "turns"), staged(stretches, "stretches")
    taken = F.crc32(F.col("conv_id").cast("string")) % BORROWED
    sizes = stretches.groupBy("conv_id").agg(F.max("turns").alias("turns"))
    source = F.col("conv_id") - F.pmod("conv_id", F.lit(FAMILY))
    lenders = sizes.select(F.col("conv_id").alias("source"), F.col("turns").alias("lendable"))
    about = sizes.select("conv_id", "turns", source.alias("source"), taken.alias("taken")).join(lenders, "source", "left")
    about = about.withColumn("lent", F.least("taken", F.coalesce("lendable", F.lit(0)))).withColumn(
        "last", F.col("lent") + F.greatest(F.col("turns") - F.col("taken"), F.lit(0)))
    about = staged(about.select("conv_id", "source", "taken", "lent", "last"), "conversations")
    starts = about.select("conv_id", F.lit(0).cast("bigint").alias("place"), F.lit(None).cast("binary").alias("digest"),
                          F.lit(0).cast("bigint").alias("size"), "last")
    first = stretches.where("before < 8").select("conv_id", "stretch", "before")
    lent = ranked.where(F.col("conv_id") % FAMILY == 0).join(first, ["conv_id", "stretch"]).select(
        F.col("conv_id").alias("source"), (F.col("rank") + F.col("before")).alias("place"), "digest", "size").where("place < 9")
    lent = about.join(lent, "source").where("place <= taken").select("conv_id", "place", "digest", "size", "last")
    # A long conversation meets its figures stretch by stretch.
    figures = stretches.join(about, "conv_id").select("conv_id", "stretch", "before", "taken", "lent", "last")
    own = ranked.join(figures, ["conv_id", "stretch"]).withColumn("place", F.col("rank") + F.col("before") - F.col("taken"))
    own = own.where("place > 0").select("conv_id", (F.col("place") + F.col("lent")).alias("place"), "digest", "size", "last")
    rows = starts.unionByName(lent).unionByName(own)
    return rows.select("conv_id", "place", "digest", "size", (F.col("place") == F.col("last")).alias("ends"))


def fingerprint(place: Column, sums: list[Column]) -> list[Column]:
    """Two 64-bit hashes of a place and the running sums up to it."""
    return [F.xxhash64(F.lit(seed), place, *sums) for seed in (1, 2)]


def prefixes(turns: DataFrame) -> DataFrame:
    """Add the fingerprint (a, b) of each turn's prefix, and that of the prefix before it (above_a, above_b)."""
    mixed = [F.xxhash64(F.lit(seed), "place", "digest") for seed in (1, 2)]
    low = F.lit((1 << 32) - 1)
    halves = [half for h in mixed for half in (h.bitwiseAND(low), F.shiftrightunsigned(h, 32))]
    parts = [F.when(F.col("place") > 0, half).otherwise(0).alias(name) for half, name in zip(halves, PARTS)]
    rows = turns.select("*", F.shiftright("place", STRETCH_BITS).alias("stretch"), *parts)
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(*BEFORE)
    totals = rows.groupBy("conv_id", "stretch").agg(*[F.sum(p).alias(p) for p in PARTS]).select(
        "conv_id", "stretch", *[F.coalesce(F.sum(p).over(earlier), F.lit(0)).alias(f"before_{p}") for p in PARTS])
    within = Window.partitionBy("conv_id", "stretch").orderBy("place")
    summed = rows.select("*", *[F.sum(p).over(within).alias(f"sum_{p}") for p in PARTS]).join(totals, ["conv_id", "stretch"])
    here = [F.col(f"sum_{p}") + F.col(f"before_{p}") for p in PARTS]
    a, b = fingerprint(F.col("place"), here)
    above_a, above_b = fingerprint(F.col("place") - 1, [s - F.col(p) for s, p in zip(here, PARTS)])
    return summed.select("conv_id", "place", "size", "ends", a.alias("a"), b.alias("b"),
                         above_a.alias("above_a"), above_b.alias("above_b"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's id texts, which arrive in order; only the running hash is held."""
    key, running = None, None
    for batch in batches:
        found = []
        for a, b, text in zip(*(column.to_pylist() for column in batch.columns)):
            if (a, b) != key:
                if key:
                    found.append((*key, running.hexdigest()))
                key, running = (a, b), hashlib.sha256(text.encode())
            else:
                running.update(b"," + text.encode())
        if found:
            yield _digest_rows(found)
    if key:
        yield _digest_rows([(*key, running.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digest = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(digest)], ["a", "b", "ends_sha256"])


def end_digests(keyed: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): the hash of the ids of all conversations that end at a node, in ascending order."""
    ended = keyed.where("ends").groupBy("a", "b", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    dealt = ended.repartition("a", "b").sortWithinPartitions("a", "b", "part")
    return dealt.select("a", "b", "ids").mapInArrow(_digests, "a bigint, b bigint, ends_sha256 string")


def with_parents(nodes: DataFrame) -> DataFrame:
    """Add each node's children (``kids``, and ``child``, their numbers' exclusive or) and its parent."""
    children = staged(nodes.where("depth > 0").groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(
        F.count("*").alias("kids"), F.bit_xor("node").alias("child")), "children")
    crowded = children.where(F.col("kids") * CROWD > nodes.count()).select("a", "b")
    names = nodes.select("a", "b", F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # Fewer than CROWD nodes can have so many children.  The rest are matched by a shuffle.
    known = F.broadcast(names.join(crowded, ["a", "b"]).select(
        F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.struct("parent", "parent_conv_id").alias("near")))
    rest = names.select(F.col("a").alias("seek_a"), F.col("b").alias("seek_b"), F.struct("parent", "parent_conv_id").alias("far"))
    found = nodes.join(known, ["above_a", "above_b"], "left")
    found = found.withColumn("seek_a", F.when(F.col("near").isNull(), F.col("above_a")).otherwise(F.col("node"))).withColumn(
        "seek_b", F.when(F.col("near").isNull(), F.col("above_b")).otherwise(F.col("a")))
    found = found.join(rest, ["seek_a", "seek_b"], "left").join(children, ["a", "b"], "left")
    parent = F.when(F.col("depth") > 0, F.coalesce("near", "far"))
    return found.select("node", "a", "b", "depth", "conv_id", "n_convs", "size", F.coalesce("kids", F.lit(0)).alias("kids"),
                        F.coalesce("child", F.lit(0)).alias("child"), parent.getField("parent").alias("parent"),
                        parent.getField("parent_conv_id").alias("parent_conv_id"))


def shared_beginnings(turns: DataFrame) -> DataFrame:
    """One row per node of the tree, from turns as ``branched`` returns them.

    ``saved_tokens`` counts the text bytes that are not repeated when members share the
    turns of a node and all below; ``n_leaves`` counts the childless nodes there.
    """
    keyed = staged(prefixes(staged(turns, "branched-turns")), "prefixes")
    nodes = keyed.groupBy("a", "b").agg(
        F.max("place").cast("int").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.max("size").alias("size"), F.max("above_a").alias("above_a"), F.max("above_b").alias("above_b"))
    nodes = staged(with_parents(staged(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")), "linked-nodes")
    tree = nodes.select("node", "parent", "depth", "kids", "child", (F.col("kids") == 0).cast("bigint").alias("n_leaves"),
                        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"])
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.join(totals, "node").join(end_digests(keyed), ["a", "b"], "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", F.col("kids").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
