"""The sorted sweep gives the rule that comparing every rule with every address gives."""

import random

from tidewater.llm import url_rules
from tidewater.llm.url_rules import apply_url_rules

SCHEMA = "host string, path string, verdict string"


def brute_force(url, rules):
    scheme, found, rest = (url or "").partition("://")
    if not found:
        return "", "", None, "allow"
    host_end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[host_end:]
    path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:host_end])
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
            if h is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, 0, None, "allow"))
    return host, path, best[3], best[4]


def cases():
    rng = random.Random(3)
    labels, paths = ["a", "b", "com", "a-b", "aa"], ["/", "/x/", "/x/y", "/xy", ""]
    host = lambda: ".".join(rng.choices(labels, k=rng.randint(1, 4)))
    rules = [(host(), rng.choice(paths), rng.choice(["allow", "block"])) for _ in range(40)]
    urls = [f"http://{host()}{rng.choice(paths)}{rng.choice(['', 'z', '?q=/x/', '#x'])}" for _ in range(600)]
    urls += [None, "", "com/x/", "http://", "HTTP://A.Com/x/?u=http://b.com/", "http://a.com:80/x/",
             "http://a\nb.com/x/\ny", "http://.com/", "http://com./x/"] + ["http://a.com/x/1"] * 50
    return rules, urls


def run(spark, rules, urls):
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(3)
    got = apply_url_rules(rows, spark.createDataFrame(rules, SCHEMA)).collect()
    assert len(got) == len(urls)
    for row in got:
        assert (row.host, row.path, row.rule, row.verdict) == brute_force(row.url, rules), row


def test_sweep_equals_brute_force(spark):
    run(spark, *cases())


def test_blocks_of_rules_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "BLOCK_RULES", 15)
    run(spark, *cases())


def test_no_rules_null_rules_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, "http://a.com/", "old", 5)], "page_id long, url string, rule string, key long")
    got = apply_url_rules(rows, spark.createDataFrame([(None, "/", "block")], SCHEMA)).collect()
    assert [(r.rule, r.verdict, r.key) for r in got] == [(None, "allow", 5)]
    assert apply_url_rules(rows.limit(0), spark.createDataFrame([], SCHEMA)).count() == 0
