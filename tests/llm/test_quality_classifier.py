"""Held-out accuracy of the co-trained classifier, and odd rows."""

from pyspark.sql import functions as F

from encore.llm.quality_classifier import co_train, score_quality
from tests.conftest import data_dir


def test_held_out_accuracy_and_odd_rows(spark):
    folder = data_dir("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = F.pmod(F.hash("doc_id"), F.lit(5)) == 0
    model = co_train(docs, labels.where(~held))
    rows = (
        score_quality(docs, model).select("row.doc_id", "quality_score")
        .join(labels.where(held), "doc_id").collect()
    )
    good = [r.quality_score >= 0.5 for r in rows if r.quality == 1 and r.toxic == 0]
    bad = [r.quality_score < 0.5 for r in rows if r.quality == 0 or r.toxic == 1]
    assert sum(good) > 0.98 * len(good) > 100
    assert sum(bad) > 0.9 * len(bad) > 20

    odd = spark.createDataFrame([(1, None, None, None, 5), (2, "", "en", "s", 6)], "doc_id long, text string, lang string, source string, quality_score int")
    scored = score_quality(odd, model).collect()
    assert len(scored) == 2 and all(0 <= r.quality_score <= 1 for r in scored)
    assert score_quality(odd.limit(0), model).count() == 0


def test_labels_that_tell_nothing_apart(spark):
    """Without labels, or with labels of one class, every document is accepted."""
    docs = spark.createDataFrame([(i, f"some text {i}", "en", "s") for i in range(20)], "doc_id long, text string, lang string, source string")
    good = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    for some_docs, labels in ((docs, good), (docs, good.limit(0)), (docs.limit(0), good)):
        scored = score_quality(docs, co_train(some_docs, labels)).collect()
        assert len(scored) == 20 and all(r.quality_score == 1 for r in scored)
