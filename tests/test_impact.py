"""Votes per version of a post and influence of users, on rows made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest

from tidewater.operators.influence import influence
from tidewater.plans.impact import comment_links, votes_per_version


def at(minute):
    return dt.datetime(2024, 5, 1, 10) + dt.timedelta(minutes=minute)


def test_votes_go_to_the_version_shown_at_their_time(spark):
    rng = random.Random(4)
    versions = [(rng.choice("ab"), n, at(rng.randrange(0, 400, 20))) for n in range(30)]
    votes = [(rng.choice("abc"), 100 + n, at(rng.randrange(-50, 500, 5)), rng.choice(["2", "3", "5", None])) for n in range(900)]
    want = []
    for post in "ab":
        mine = sorted((time, key) for name, key, time in versions if name == post)
        for n, (time, key) in enumerate(mine):
            end = mine[n + 1][0] if n + 1 < len(mine) else None
            got = [kind for name, _, when, kind in votes if name == post and when >= time and (end is None or when < end)]
            want.append((post, n + 1, key, time, end, got.count("2"), got.count("3")))
    kinds = "post_id string, message_id long, publish_time timestamp"
    found = votes_per_version(spark.createDataFrame(versions, kinds),
                              spark.createDataFrame(votes, f"{kinds}, vote_type_id string"))
    text = found.selectExpr("post_id", "version", "message_id", "string(published)", "string(replaced)", "up_votes", "down_votes")
    assert sorted(map(tuple, text.collect())) == [
        (*row[:3], str(row[3]), row[4] and str(row[4]), *row[5:]) for row in sorted(want, key=lambda row: row[:2])]
    assert votes_per_version(spark.createDataFrame([], kinds),
                             spark.createDataFrame(votes, f"{kinds}, vote_type_id string")).count() == 0


def exact_influence(links):
    """The solution of the linear equations, by member."""
    members = sorted({end for source, target, _ in links for end in (source, target)})
    place, size = {m: n for n, m in enumerate(members)}, len(members)
    passes = np.zeros((size, size))
    for source, target, count in links:
        passes[place[target], place[source]] += count
    sent = passes.sum(0)
    passes = np.where(sent > 0, passes / np.maximum(sent, 1), 1 / size)
    return dict(zip(members, np.linalg.solve(np.eye(size) - 0.85 * passes, np.full(size, 0.15 / size))))


@pytest.mark.parametrize("shape,error", [("random", 0.0005), ("star and ring", 0.1)])
def test_influence_equals_the_exact_solution(spark, shape, error):
    rng = random.Random(2)
    if shape == "random":
        links = {(rng.randrange(40), rng.randrange(60)): rng.randint(1, 4) for _ in range(150)}
    else:  # slow to settle: two members that only link to each other, and many that link to one of them
        links = {(0, 1): 1, (1, 0): 3} | {(n, 0): 1 for n in range(2, 50)} | {(n, n + 1): 2 for n in range(2, 50)}
    links = [(source, target, count) for (source, target), count in links.items() if source != target]
    found = influence(spark.createDataFrame(links, "source long, target long, links long"), error).collect()
    want = exact_influence(links)
    assert {row.member for row in found} == set(want) and len(found) == len(want)
    assert all(abs(row.influence / want[row.member] - 1) < error for row in found)
    assert abs(sum(row.influence for row in found) - 1) < 1e-9
    assert all(row.links_received == sum(n for _, target, n in links if target == row.member) for row in found)


def test_links_between_writers_and_owners(spark):
    comments = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (1, 8), (1, None), (3, 7), (9, 7), (None, 7)], "post_id long, user_id long")
    questions = spark.createDataFrame([(1, 8), (2, 8), (3, None), (4, 7)], "id long, owner_user_id long")
    links = comment_links(comments, questions)
    assert [tuple(row) for row in links.collect()] == [(7, 8, 3)]
    assert influence(links.limit(0)).count() == 0
