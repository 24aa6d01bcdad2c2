"""Round trips through files and topics."""

import json

from pyspark.sql import functions as F

from tidewater.plans.documents import read_question_documents_from
from tidewater.plans.questions import TAG_CSV_SCHEMA, export_tags_csv
from tidewater.sources.tables import read_csv, read_json_lines, read_query


def test_csv_round_trip_keeps_every_field(spark, scratch):
    # Made-up tag texts with quotes, commas, spaces, newlines and nulls.
    texts = ['c#|.net', ' spaced | tags ', 'quo"te|x', 'comma,tag', None, '', 'multi\nline']
    df = spark.createDataFrame([(t,) for t in texts], "tags string")
    export_tags_csv(df, scratch)
    back = [r["tags"] for r in read_csv(spark, scratch, TAG_CSV_SCHEMA).collect()]
    assert len(back) == len(texts)
    normal = sorted((t or "" for t in back))
    assert normal == sorted(t or "" for t in texts)


def test_json_documents_folder(spark, scratch):
    import os
    local = scratch.replace("file:", "")
    os.makedirs(local, exist_ok=True)
    docs = [[{"id": 1, "title": " a ", "view_count": None, "creation_date": "2008-01-01T00:00:00.5Z",
              "tags": "x"}],
            [{"id": 2, "title": "b", "view_count": 3, "creation_date": "2009-06-01T12:00:00+02:00",
              "tags": None}, {"id": 3, "title": "c", "view_count": 4,
                              "creation_date": "2009-06-01T12:00:00Z", "tags": "y|z"}]]
    for i, doc in enumerate(docs):
        with open(os.path.join(local, f"doc-{i}.json"), "w") as f:
            json.dump(doc, f, indent=2)
    got = {r["id"]: r for r in read_question_documents_from(spark, scratch).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["title"] == " a " and got[2]["creation_date"].hour == 10


def test_json_lines_and_query(spark, scratch):
    spark.createDataFrame([('{"creation_date": "x", "id": "1"}',)], "value string") \
        .write.text(scratch)
    df = read_json_lines(spark, scratch, "creation_date string, id string")
    spark.createDataFrame([(1,)], "n int").createOrReplaceTempView("lines")
    out = read_query(spark, "SELECT count(*) AS n FROM {lines} WHERE creation_date = :d",
                     {"lines": df}, args={"d": "x"})
    assert out.first()["n"] == 1
    # The caller's own view of that name is left as it was.
    assert spark.table("lines").first()["n"] == 1


def test_numbered_lines_round_trip(spark, scratch):
    import os
    from tidewater.plans.exports import parse_lines
    from tidewater.sources.tables import read_numbered_lines
    local = scratch.replace("file:", "")
    os.makedirs(local, exist_ok=True)
    # Made-up export lines: blank, cut-off, CR-terminated, escaped and repeated.
    files = {"posts-00000-000.jsonl": ['{"id": "1", "creation_date": "2023-07-03T00:00:00"}', "",
                                       '{"id": "2", "creation_dat', '  {"id": "3"}\r',
                                       '{"creation_date": "\\u0032023"}'],
             "posts-00000-001.jsonl": ['{"id": "4", "creation_date": null}'] * 2}
    for name, lines in files.items():
        with open(os.path.join(local, name), "w", newline="") as f:
            f.write("\n".join(lines) + "\n")
    got = {(r["file_name"], r["line_no"]): r["line"] for r in read_numbered_lines(spark, scratch).collect()}
    want = {(n, i + 1): line for n, lines in files.items() for i, line in enumerate(lines)}
    assert got == want
    parsed = {(r["file_name"], r["line_no"]): r for r in
              parse_lines(read_numbered_lines(spark, scratch)).collect()}
    assert [parsed[("posts-00000-000.jsonl", i)]["valid"] for i in range(1, 6)] == \
        [True, False, False, True, True]
    assert parsed[("posts-00000-000.jsonl", 5)]["creation_date"] == "2023"


def test_bad_lines_of_a_split_file_keep_their_numbers(spark, scratch):
    import os
    from tidewater.plans.exports import histogram_of_files
    local = scratch.replace("file:", "")
    os.makedirs(f"{local}/in")
    # Made-up export lines: every 97th is cut off, and every 101st lacks the date.
    lines = ['{"id": "1", "creat' if k % 97 == 0 else '{"id": "2"}' if k % 101 == 0 else
             f'{{"creation_date": "2023-07-{k % 9}"}}' for k in range(1, 4001)]
    for name in ("a.jsonl", "b.jsonl"):
        with open(f"{local}/in/{name}", "w") as f:
            f.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)  # some ten tasks a file
    try:
        found = {r["creation_date"]: r["record_count"] for r in histogram_of_files(spark, f"{scratch}/in", f"{scratch}/bad").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == {f"2023-07-{d}": 2 * sum(f'7-{d}"' in line for line in lines) for d in range(9)}
    bad = sorted((r["file_name"], r["line_no"], r["reason"]) for r in spark.read.parquet(f"{scratch}/bad").collect())
    assert bad == [(name, k, "malformed" if k % 97 == 0 else "missing_creation_date")
                   for name in ("a.jsonl", "b.jsonl") for k in range(1, 4001) if k % 97 == 0 or k % 101 == 0]


def test_kafka_records_become_envelopes(spark):
    import datetime as dt
    from tidewater.sources.topics import from_kafka_records
    # Made-up Kafka-shaped records for the test.
    schema = ("key binary, value binary, topic string, partition int, offset long, "
              "timestamp timestamp, timestampType int, "
              "headers array<struct<key:string,value:binary>>")
    t = dt.datetime(2023, 7, 3, 12)
    rows = [(None, b'{"id": "1"}', "posts", 0, 5, t, 0, [("creation_date", b"1688344161000")]),
            (None, b"", "posts", 3, 7, t, 0, None)]
    out = from_kafka_records(spark.createDataFrame(rows, schema)).collect()
    assert out[0]["message_id"] == 5 and out[0]["attributes"] == {"creation_date": "1688344161000"}
    assert out[1]["message_id"] == (3 << 43) + 7 and out[1]["attributes"] is None
    assert bytes(out[1]["value"]) == b"" and out[0]["publish_time"] == t
