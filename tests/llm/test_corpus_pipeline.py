"""The whole corpus preparation on built documents: what goes, what stays, what is cut."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    # Made-up words stand for ordinary, toxic and benchmark text.
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    clean = [[word() for _ in range(120)] for _ in range(40)]
    insults = ["zzorgle", "xxarpid", "qqumbo", "vvexxol", "wwyrrt", "yyokkun"]
    toxic = [[word() for _ in range(40)] + insults for _ in range(30)]
    item = [word() for _ in range(30)]
    near = clean[1][:60] + ["changed"] + clean[1][61:]
    docs = [(k, " ".join(words)) for k, words in enumerate(clean)]
    docs += [(100 + k, " ".join(words)) for k, words in enumerate(toxic)]
    docs += [(200, "  ".join(clean[0])), (201, " ".join(near)), (202, " ".join(clean[2][::-1] + item))]
    labels = [(k, 1, int(k >= 100)) for k, _ in docs if k < 200]
    for name, rows, kind in [("documents", docs, "doc_id long, text string"),
                             ("labels", labels, "doc_id long, quality int, toxic int"),
                             ("benchmark", [(1, " ".join(item))], "item_id long, text string")]:
        spark.createDataFrame(rows, kind).write.parquet(f"{scratch}/{name}.parquet")
    lengths = {row.doc_id: row.length for row in corpus_pipeline.run(spark, scratch).collect()}
    assert set(lengths) == {*range(40), 202}
    reverse = corpus_pipeline.packed(spark, spark.createDataFrame(docs[-1:], "doc_id long, text string"), scratch)
    assert lengths[202] < reverse.first().length
