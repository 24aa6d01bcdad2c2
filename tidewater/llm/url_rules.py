"""Allow and block rules for web addresses, matched by a sorted sweep.

A rule names a host and a path.  It fits an address if the address is on that
host or one of its subdomains and the address's path starts with the rule's.
Written backwards, label by label (``com.example.www.``), a host's subdomains
are exactly the keys that start with the host's key: one interval of the sorted
keys.  Addresses are sorted by key inside each partition and swept together
with the sorted rules, while a stack holds the nested rule hosts whose
intervals are open.  Addresses never move between machines, so a host that
holds most rows costs no more than others.

Defined results: the longest fitting rule (host and path together) wins, then
the longer host, then ``block``; without one, rule is null and the verdict is
``default``.  A null address, or one without ``://``, has an empty host and path
and fits no rule.  Rules with a null part are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import staged

# Rules are swept in sorted blocks of this many, which bounds what is broadcast.
BLOCK_RULES = 500_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Host (with any port or user part) after the first ``://``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path after the host, up to the first ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Host labels from the right, each ended by a dot: subdomains share a prefix."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class Sweep:
    """Walks sorted host keys along the sorted rules, with a stack of open rule hosts."""

    def __init__(self, rules: list[tuple[str, str, str, str]]):
        """``rules``: (host key, path, rule text, verdict), in key order."""
        self.rules, self.at = rules, 0
        self.open: list[tuple[str, dict[int, dict[str, tuple[str, str]]]]] = []

    def advance(self, key: str) -> None:
        """Close the intervals that ``key`` has left and open those it has reached."""
        while self.at < len(self.rules) and self.rules[self.at][0] <= key:
            host, path, rule, verdict = self.rules[self.at]
            while self.open and not host.startswith(self.open[-1][0]):
                self.open.pop()
            if not self.open or self.open[-1][0] != host:
                self.open.append((host, {}))
            same_length = self.open[-1][1].setdefault(len(path), {})
            if verdict == "block" or path not in same_length:
                same_length[path] = (rule, verdict)
            self.at += 1
        while self.open and not key.startswith(self.open[-1][0]):
            self.open.pop()

    def best(self, path: str) -> tuple[int, int, str, str] | None:
        """(rule length, host length, rule, verdict) of the longest open rule for ``path``."""
        fits = [(len(found[0]), len(host), *found)
                for host, by_length in self.open for length, paths in by_length.items()
                if (found := paths.get(path[:length]))]
        return max(fits, default=None)


def _sweep(shared: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sweep = Sweep(shared.value)
        for batch in batches:
            found = []
            keys, paths, earlier = (batch.column(name).to_pylist()
                                    for name in ("key", "path", "found"))
            for key, path, old in zip(keys, paths, earlier):
                sweep.advance(key)
                best = sweep.best(path)
                rank = (best[0], best[1], best[3] == "block") if best else None
                if old and (not best or (old["length"], old["host"], old["verdict"] == "block") >= rank):
                    found.append(old)
                else:
                    found.append(best and dict(zip(("length", "host", "rule", "verdict"), best)))
            place = batch.schema.get_field_index("found")
            yield batch.set_column(place, "found", pa.array(found, batch.schema.field("found").type))

    return run


def _rule_blocks(rules: DataFrame) -> Iterator[list[tuple[str, str, str, str]]]:
    """Sorted rules, in blocks of bounded size."""
    host, path = F.translate("host", UPPER, LOWER), F.col("path")
    keyed = rules.where("host is not null and path is not null and verdict is not null").select(
        host_key(host).alias("key"), path, F.concat(host, path).alias("rule"), "verdict").distinct()
    block = []
    for row in keyed.orderBy("key", "path", "verdict").toLocalIterator():
        block.append(tuple(row))
        if len(block) >= BLOCK_RULES:
            yield block
            block = []
    yield block


def apply_url_rules(rows: DataFrame, rules: DataFrame, url_col: str = "url",
                    default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has the text columns host, path and verdict (allow or block).
    Columns of ``rows`` that bear one of the new names are replaced.
    """
    context = rows.sparkSession.sparkContext
    url = F.col(url_col)
    out = rows.select(F.struct("*").alias("row"), url_host(url).alias("host"), url_path(url).alias("path"),
                      F.lit(None).cast("struct<length:bigint,host:bigint,rule:string,verdict:string>").alias("found"))
    out = out.withColumn("key", host_key(F.col("host")))
    for number, block in enumerate(_rule_blocks(rules)):
        if number:
            out = staged(out, "url-rules")
        out = out.sortWithinPartitions("key").mapInArrow(_sweep(context.broadcast(block)), out.schema)
    new = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("found.rule"),
           "verdict": F.coalesce("found.verdict", F.lit(default))}
    kept = [F.col("row").getField(name).alias(name) for name in rows.columns if name not in new]
    return out.select(*kept, *(column.alias(name) for name, column in new.items()))
