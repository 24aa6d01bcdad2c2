"""Tag lists stored as one pipe-delimited text.

Tags are split on every ``|`` with no trimming or case folding: ``a||b`` and
a trailing pipe hold the empty-string tag.  Null or empty text has no tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAG_SEPARATOR_REGEX = r"\|"


def split_tags(tags="tags") -> Column:
    """The tag pieces of a tags text, ``[]`` for null or empty text."""
    col = F.col(tags) if isinstance(tags, str) else tags
    return (F.when(col.isNull() | (col == ""), F.array().cast("array<string>"))
             .otherwise(F.split(col, TAG_SEPARATOR_REGEX, -1)))


def split_tags_unguarded(tags="tags") -> Column:
    """Split with no guard: null or empty text gives one empty-string tag."""
    col = F.col(tags) if isinstance(tags, str) else tags
    return F.split(F.coalesce(col, F.lit("")), TAG_SEPARATOR_REGEX, -1)


def explode_tags(df: DataFrame, tags: str = "tags", keep: list[str] | None = None,
                 with_position: bool = False, outer: bool = False) -> DataFrame:
    """One row per tag occurrence, optionally with its 1-based position.

    ``outer=True`` keeps rows without tags once, with a null tag, so that a
    group whose rows carry no tags still exists downstream.
    """
    keep = list(keep if keep is not None else [c for c in df.columns if c != tags])
    pieces = split_tags(tags)
    if with_position:
        gen = F.posexplode_outer(pieces) if outer else F.posexplode(pieces)
        out = df.select(*keep, gen.alias("position", "tag"))
        return out.withColumn("position", (F.col("position") + 1).cast("int"))
    gen = F.explode_outer(pieces) if outer else F.explode(pieces)
    return df.select(*keep, gen.alias("tag"))
