"""Pipeline stages keep the columns that documents bring along. All rows are made up for the test."""

import random

import corpus_pipeline


def test_columns_named_like_the_operators_own_stay(spark, scratch):
    rng = random.Random(13)
    text = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(80))
    rows = [(i, 77, text() if i % 9 else None, f"size {i}", i % 3 == 0, -i) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, n_words int, text string, size string, kept boolean, slot_ long")
    labels = [(i, int(i % 4 > 0), 0) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    given = {row[0]: row for row in rows}
    good = corpus_pipeline.keep_good_documents(spark, docs, scratch)
    assert good.schema == docs.schema
    kept = good.collect()
    assert kept and all(tuple(row) == given[row["doc_id"]] for row in kept)
    sharded = corpus_pipeline.sort_into_shards(spark, docs, scratch)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert sorted(tuple(row)[:6] for row in sharded.collect()) == sorted(rows)
    assert corpus_pipeline.sort_into_shards(spark, docs.select("doc_id", "text"), scratch).count() == 60
