import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from trellis.llm import toxicity
from trellis.llm.batches import stored
from trellis.llm.bpe import WordBpe
from trellis.llm.queries import vocabulary_file


def test_last_stage_returns_the_token_ids(spark):
    rows = [(1, "From raw documents to training tokens"), (2, ""), (3, None), (1, "From raw documents to training tokens")]
    name, stage = corpus_pipeline.STAGES[-1]
    got = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    with open(vocabulary_file(), encoding="utf-8") as file:
        coder = WordBpe(file.read())
    assert name == "tokens" and len(got) == len(rows)
    for row in got:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.n_tokens
        assert coder.decode(ids) == coder.encode([dict(rows)[row.doc_id] or ""])[0][1]


def through_all_stages(spark, docs, folder):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "stage-test")
        results.append(docs)
    return results


def test_odd_documents_pass_all_stages(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    extra = [F.lit(1).alias(c) for c in ("x.y", "row", "score", "copies", "size", "id")]
    without_id = docs.where("text is not null").limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    stages = through_all_stages(spark, docs.unionByName(without_id).select("*", *extra), folder)
    for stage in stages[:-1]:
        assert stage.columns == [*docs.columns, "x.y", "row", "score", "copies", "size", "id"]
    assert stages[0].where("doc_id is null").count() == 1
    assert stages[-1].count() == stages[-2].count() > 0


def test_an_empty_table_passes_all_stages(spark, data_dir):
    folder = f"{data_dir}/odd"
    stages = through_all_stages(spark, spark.read.parquet(f"{folder}/documents.parquet").limit(0), folder)
    assert [s.count() for s in stages] == [0] * 5


def test_toxic_rows_without_a_doc_id_go_too(spark):
    # Invented words stand for insults here.
    mild = ["a calm walk by the river", "rain fell on the quiet town", "they read a long book", "bread and soup for dinner"]
    rows = [(n, f"{mild[n % 4]} {n}" + (" you grobnak" if n % 3 == 0 else ""), int(n % 3 == 0)) for n in range(300)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(known.drop("toxic"), known.drop("text"))
    docs = spark.createDataFrame([(None, "what a grobnak###"), (None, mild[0]), (5, "GROBNAK!"), (6, None), (7, "")], "doc_id long, text string")
    kept = toxicity.drop_toxic(docs, model, 0.7).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, mild[0]), (6, None), (7, "")}
