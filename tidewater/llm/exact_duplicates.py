"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size.  The distinct blocks are sorted and
each gets an integer name; then adjacent pairs of names are named the same way,
level by level, until one name is left per document.  Equal names at the same
level mean equal texts: names stand for content compared in full, so nothing can collide.

Copies are reduced to distinct blocks before the shuffle, and names travel back
by the block's 64-bit hash.  Where two different blocks share a hash, the
content itself decides.

Defined results: null counts as an empty text; runs of white space (space, tab to
carriage return) equal one space; rows that share a document id are separate
documents; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import numbered, staged

BLOCK_CHARS = 4096


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _names(content: DataFrame, columns: list[str]) -> DataFrame:
    """One integer per distinct content: its place in the sorted order of its partition."""
    distinct = content.select("hash", *columns).distinct().sortWithinPartitions(*columns)
    named = distinct.withColumn("name", F.monotonically_increasing_id())
    return staged(named, "names")


def name_documents(rows: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``rows`` (row, text, payload) become (row, payload, level, name)."""
    spots = F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.length("text") - 1) / block_chars)))
    cut = F.transform(spots, lambda k: F.substring(F.col("text"), (k * block_chars + 1).cast("int"), F.lit(block_chars)))
    blocks = rows.select("row", "payload", F.posexplode(cut).alias("at", "block"))
    blocks = blocks.withColumn("hash", F.xxhash64("block"))
    names = _names(blocks, ["block"])
    shared = names.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    if shared.isEmpty():
        blocks = blocks.drop("block").join(names.select("hash", "name"), "hash")
    else:
        blocks = blocks.join(names, ["hash", "block"])
    payload = F.when(F.col("at") == 0, F.col("payload")).alias("payload")
    level, done = 0, []
    pairs = staged(blocks.select("row", "at", "name", payload), "named-blocks")
    while True:
        sizes = pairs.groupBy("row").agg(F.max("at").alias("last"))
        many = staged(sizes.where("last > 0").select("row"), "longer")
        if many.isEmpty():
            done.append(pairs.select("row", "payload", F.lit(level).alias("level"), "name"))
            return _union(done)
        whole = pairs.join(many.hint("merge"), "row", "left_anti")
        done.append(whole.select("row", "payload", F.lit(level).alias("level"), "name"))
        side = F.col("at") % 2
        pairs = pairs.join(many.hint("merge"), "row", "left_semi").groupBy("row", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(side == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right"),
            F.max("payload").alias("payload"))
        pairs = pairs.withColumn("hash", F.xxhash64("left", "right"))
        names = _names(pairs, ["left", "right"]).drop("hash").hint("merge")
        pairs = staged(pairs.join(names, ["left", "right"]).select("row", "at", "name", "payload"), "named-pairs")
        level += 1


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which copy stays, how many there are, and its digest.

    Of equal texts the row with the smallest document id stays (of repeated ids,
    the first row read).  ``row`` numbers the rows of ``docs`` in reading order.
    """
    text = normalised(F.col(text_col))
    rows = numbered(docs, F.col(id_col).alias("doc_id"), text.alias("text"))
    payload = F.struct("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    named = name_documents(rows.select("row", "text", payload.alias("payload")))
    named = named.select("row", "payload.*", "level", "name")
    # Null ids come last, so a document with an id is preferred.
    rank = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    groups = named.groupBy("level", "name").agg(F.min(rank).alias("keep"), F.count("*").alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        "row", "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts.

    ``docs`` is read twice and must give the same rows in the same order, as a written table does.
    """
    dropped = copy_groups(docs, id_col, text_col).where("not kept").select("row")
    return numbered(docs, F.struct("*").alias("doc")).join(dropped, "row", "left_anti").select("doc.*")
