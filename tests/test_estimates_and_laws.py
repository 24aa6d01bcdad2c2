"""Jobs without an exact SQL answer: estimates against exact counts, round trips, laws."""

import json
import os

import pytest

from oracle import duck_connection
from tidewater.plans import comments, questions, topics


def within(estimate, exact):
    return abs(estimate - exact) <= max(0.03 * exact, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck_connection(path)


def test_tag_cardinality_batch(spark, data):
    path, con = data
    row = questions.tag_cardinality_batch(spark, path).first()
    exact = con.execute(questions.DISTINCT_TAGS_2008_2009_SQL).fetchone()[0]
    assert row["exact_distinct"] == exact and within(row["estimated_distinct"], exact)


def test_approx_distinct_tags(spark, data):
    path, con = data
    estimate = questions.approx_distinct_tags(spark, path).first()["estimated_distinct"]
    exact = con.execute(questions.EXACT_DISTINCT_TAGS_SQL).fetchone()[0]
    assert within(estimate, exact)


def test_yearly_and_monthly_estimates(spark, data):
    path, con = data
    yearly = {r["year"]: r["estimate"] for r in questions.approx_distinct_tags_per_year(spark, path).collect()}
    exact_year = dict(con.execute(questions.DISTINCT_TAGS_PER_YEAR_SQL).fetchall())
    assert yearly.keys() == exact_year.keys()
    assert all(within(yearly[y], exact_year[y]) for y in yearly)
    monthly = {r["month"]: r["estimate"] for r in questions.merge_tag_sketches(spark, path).collect()}
    exact_month = dict(con.execute(questions.DISTINCT_TAGS_PER_MONTH_SQL).fetchall())
    assert monthly.keys() == exact_month.keys()
    assert all(within(monthly[m], exact_month[m]) for m in monthly)
    assert all(exact_month[m] > 0 or monthly[m] == 0.0 for m in monthly)


def test_daily_sketches(spark, data):
    path, con = data
    daily = {r["day"]: r["estimate"] for r in questions.tag_sketches_per_day(spark, path).collect()}
    exact = dict(con.execute(questions.DAILY_DISTINCT_TAGS_EXACT_SQL).fetchall())
    assert daily.keys() == exact.keys()
    assert all(within(daily[d], exact[d]) and (exact[d] > 0 or daily[d] == 0.0) for d in daily)


def test_distinct_voted_posts(spark, data):
    path, con = data
    exact = {r[0].replace(tzinfo=None): r[1] for r in
             con.execute(topics.DISTINCT_VOTED_POSTS_PER_HOUR_EXACT_SQL).fetchall()}
    got = {r["window_start"]: r["estimate"] for r in topics.distinct_voted_posts_per_hour(spark, path).collect()}
    assert got.keys() == exact.keys() and all(within(got[w], exact[w]) for w in got)


def test_published_topic_round_trips(spark, data):
    path, _ = data
    src = {r["id"]: r for r in spark.read.parquet(os.path.join(path, "questions.parquet")).collect()}
    out = questions.publish_question_messages(spark, path).collect()
    assert len(out) == len(src)
    for r in out:
        payload = json.loads(r["payload"])
        q = src[r["id"]]
        assert set(payload) == {"id", "title", "view_count", "creation_date", "tags"}
        assert payload["title"] == q["title"] and payload["tags"] == q["tags"]
        assert payload["view_count"] == q["view_count"]
        assert payload["creation_date"] == q["creation_date"].strftime("%Y-%m-%dT%H:%M:%S.%f")


def test_question_comment_cogroup_laws(spark, data):
    path, _ = data
    out = questions.question_comment_cogroup(spark, path).collect()
    n_questions = spark.read.parquet(os.path.join(path, "questions.parquet")).count()
    n_comments = spark.read.parquet(os.path.join(path, "comments.parquet")).count()
    assert sum(len(r["questions"]) for r in out) == n_questions
    assert sum(len(r["comments"]) for r in out) == n_comments
    assert len({r["id"] for r in out}) == len(out)
    for r in out:
        assert all(q["id"] == r["id"] for q in r["questions"])
        assert all(c["post_id"] == r["id"] for c in r["comments"])


def test_sentiment_label_lines_are_written(spark, data):
    path, _ = data
    rows = comments.comment_sentiment_labels(spark, path)
    assert all(r["label"] in ("positive", "negative", "neutral") for r in rows.collect())


def test_chunked_cogroup_job_keeps_every_row(spark, data):
    path, _ = data
    out = questions.question_comment_cogroup_chunked(spark, path).collect()
    n_questions = spark.read.parquet(os.path.join(path, "questions.parquet")).count()
    comment_ids = [r["comment_id"] for r in
                   spark.read.parquet(os.path.join(path, "comments.parquet")).collect()]
    assert sum(len(r["questions"]) for r in out) == n_questions
    assert sorted(c["comment_id"] for r in out for c in r["comments"]) == sorted(comment_ids)
    assert len({(r["id"], r["chunk"]) for r in out}) == len(out)
