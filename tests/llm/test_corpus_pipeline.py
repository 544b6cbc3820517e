"""Stages of the corpus pipeline on made-up rows with null and repeated ids."""

import random

import corpus_pipeline
from corpus_pipeline import drop_leaked, keep_one_of_each_group, remove_passages
from tests.conftest import data_dir


def test_null_and_repeated_ids(spark, tmp_path):
    rng = random.Random(3)
    article = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(80))
    a, b, c, d, item = (article() for _ in range(5))
    leaked = f"{article()} {item} {article()}"
    rows = [(1, a), (1, a), (None, b), (None, b), (None, c), (2, c), (3, d), (3, leaked), (None, leaked), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    order = lambda found: sorted(map(tuple, found.collect()), key=str)
    one = [(1, a), (None, b), (2, c), (3, d), (3, leaked), (None, None)]
    assert order(keep_one_of_each_group(spark, docs, "")) == sorted(one, key=str)
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert order(drop_leaked(spark, docs, str(tmp_path))) == sorted((r for r in rows if r[1] != leaked), key=str)


def test_passages_of_rows_that_share_ids(spark):
    """Made-up rows with null and equal ids, and columns named like the stages' own."""
    rng = random.Random(5)
    article = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(30))
    shared, own = article(), [article() for _ in range(5)]
    rows = [(i, f"{text} {shared}", 7, "t", "k", "o") for i, text in zip((None, None, 4, 4, 2), own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, _text string, _key string, own_id string").repartition(2)
    got = remove_passages(spark, docs, "")
    assert got.schema == docs.schema
    # The row with an id to itself keeps the passage; all others lose it.
    assert {r.text for r in got.collect()} == {*own[:4], f"{own[4]} {shared}"}
    assert {(r.n_chars == len(r.text), r._text, r._key, r.own_id) for r in got.where("doc_id is null or doc_id = 4").collect()} == {(True, "t", "k", "o")}
    assert keep_one_of_each_group(spark, docs, "").schema == docs.schema


def test_all_stages(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    encoded = corpus_pipeline.run(spark, folder)
    ids = {r[0] for r in encoded.select("doc_id").collect()}
    labels = spark.read.parquet(f"{folder}/labels.parquet").join(docs, "doc_id")
    good = {r[0] for r in labels.where("quality = 1 and toxic = 0").dropDuplicates(["text"]).select("doc_id").collect()}
    assert ids <= {r[0] for r in docs.select("doc_id").collect()} and len(ids) == encoded.count()
    assert 0.5 * docs.count() < len(ids) < docs.count() and len(good & ids) > 0.7 * len(good)
