"""Influence in a network of links (PageRank): who is linked to by those who are much linked to."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import new_work_dir

DAMPING = 0.85
TOLERANCE = 0.0005  # largest relative error of any member's influence
EARLIER = ("value1", "value2", "change0", "change1")  # results of the rounds before, and what they changed


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` as a table in the shared folder, so that later rounds never compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def influence(links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(member, links_received, influence) for all members of ``links`` (source, target, links).

    ``links`` counts parallel links, with one row per pair.  Members pass on their
    influence in equal parts, one per outgoing link, and those without any pass it to
    all; 0.15 of it is spread evenly.  The values sum to 1.

    Each round starts from a mix of the last three results, chosen to cancel most of what
    they still changed, which halves the number of rounds.  They end once no value changes by
    more than ``tolerance`` times the evenly spread part.  All further rounds together would
    then change no value by more than that share of itself, whatever the network looks
    like.  Without links there are no rows.
    """
    base = new_work_dir(links.sparkSession, "influence")
    links = _written(links, f"{base}/links")
    ends = links.select(F.col("source").alias("member"), F.col("links").alias("sent"), F.lit(0).alias("received")).unionByName(
        links.select(F.col("target").alias("member"), F.lit(0).alias("sent"), F.col("links").alias("received")))
    members = _written(ends.groupBy("member").agg(F.sum("sent").alias("sent"), F.sum("received").alias("links_received")),
                       f"{base}/members")
    totals = members.agg(F.count(F.lit(1)), F.count_if(F.col("sent") == 0)).first()
    size, unspent = totals[0], totals[1] / max(totals[0], 1)
    if not size:
        return members.select("member", "links_received", F.lit(0.0).alias("influence"))
    even, mix, rounds = (1 - DAMPING) / size, [1.0, 0.0, 0.0], 0
    now = members.select("*", F.lit(1.0 / size).alias("value0"), *[F.lit(0.0).alias(name) for name in EARLIER])
    while True:
        start = sum((F.col(f"value{k}") * share for k, share in enumerate(mix)), F.lit(0.0))
        parts = now.where("sent > 0").select(F.col("member").alias("source"), (start / F.col("sent")).alias("part"))
        passed = links.join(parts, "source").groupBy(F.col("target").alias("member")).agg(
            F.sum(F.col("links") * F.col("part")).alias("passed"))
        value = F.lit(even + DAMPING * unspent / size) + DAMPING * F.coalesce("passed", F.lit(0.0))
        rounds += 1
        now = _written(now.join(passed, "member", "left").select(
            "member", "sent", "links_received", value.alias("value0"), F.col("value0").alias("value1"),
            F.col("value1").alias("value2"), (value - start).alias("change0"), F.col("change0").alias("change1"),
            F.col("change1").alias("change2")), f"{base}/round-{rounds}")
        last, before = F.col("change0") - F.col("change1"), F.col("change1") - F.col("change2")
        unused = [F.coalesce(F.sum(F.when(F.col("sent") == 0, F.col(f"value{k}"))), F.lit(0.0)) for k in range(3)]
        change, *sums = now.agg(F.max(F.abs("change0")), *unused, F.sum(last * last), F.sum(last * before), F.sum(before * before),
                                F.sum(last * F.col("change0")), F.sum(before * F.col("change0"))).first()
        if change <= tolerance * even:
            return now.select("member", "links_received", F.col("value0").alias("influence"))
        a, b, c, d, e = sums[3:]
        if rounds > 2:
            first, second = np.linalg.lstsq([[a, b], [b, c]], [d, e], rcond=None)[0].tolist()
            mix = [1 - first, first - second, second]
        unspent = sum(share * total for share, total in zip(mix, sums))
