"""From raw documents to piece ids for training a language model.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame.  All but the
last return the columns of ``documents``: they drop documents, or text inside
them.  Between stages the documents are written as Parquet and read again, so a lost
executor costs a re-read and never a whole run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.decontamination import without_items
from encore.llm.passage_dedup import remove_repeated_passages
from encore.llm.passages import with_own_ids
from encore.llm.pieces import MODEL_FILE, encode_texts
from encore.llm.quality_classifier import Settings, co_train, score_quality
from encore.llm.simhash_dedup import one_of_each_group
from encore.session import materialize


def keep_acceptable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and abuse, as the classifier learns them from ``labels``."""
    model = co_train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where(F.col("quality_score") >= Settings.accept).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are near-duplicates of each other, keep the one with the smallest id."""
    return one_of_each_group(docs)


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents without any stay as they are."""
    rows, own_id = with_own_ids(docs, "doc_id")
    text = F.decode("kept", "UTF-8")
    changed = {"text": text, "n_chars": F.length(text)}
    return remove_repeated_passages(rows, doc_id=own_id).select(*[
        F.when(F.col("n_removed") > 0, changed[f.name].cast(f.dataType)).otherwise(F.col("row")[f.name]).alias(f.name)
        if f.name in changed else F.col("row")[f.name].alias(f.name)
        for f in docs.schema
    ])


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, from the vocabulary in TOKENIZER_DIR."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("quality classifier", keep_acceptable),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", remove_passages),
    ("benchmark decontamination", drop_leaked),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
