"""The whole preparation on the small tables: what goes, what stays, and that the text packed is the text kept."""

import corpus_pipeline
from sociolab.llm.personal import find_patterns


def test_stages_act_on_the_documents(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}
    docs, seen = documents, [{r["doc_id"] for r in documents.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.schema.names == documents.schema.names
        seen.append({r["doc_id"] for r in docs.collect()})
        assert seen[-1] <= seen[-2] and docs.count() == len(seen[-1])
    wrong = [i for i, quality in labels.items() if (i in seen[1]) != (quality == 1)]
    assert len(wrong) <= 0.05 * len(labels)
    assert seen[3] == seen[4] and not any(find_patterns(r["text"]) for r in docs.collect())
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r["doc_id"] for r in packed.collect()} == seen[4]


def test_odd_tables(spark, tmp_path):
    rows = [(1, None, "x", 0), (1, None, "x", 0), (None, "some words", None, 1), (2, "mail a@b.example.com", "y", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score string, n_chars long")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(r["length"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect())[0] == 1
