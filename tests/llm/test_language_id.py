"""Language identification: exact parses on small texts and held-out accuracy."""

import random

import numpy as np

from tests.conftest import data_dir
from encore.llm.language_id import LANE, Parsers, _symbols, identify_languages, run_language_id


def plain_pieces(sample: str, text: str) -> int:
    total = 0
    for at in range(0, len(text), LANE):
        part, start = text[at : at + LANE], 0
        while start < len(part):
            end = start + 1
            while end < len(part) and part[start : end + 1] in sample:
                end += 1
            total, start = total + 1, end
    return total


def test_pieces_match_plain_greedy_parsing():
    rng = random.Random(2)
    samples = tuple((name, "".join(rng.choices(letters, k=300))) for name, letters in (("a", "abcd é"), ("b", "bcde ß")))
    parsers = Parsers(samples)
    clean = lambda t: "".join(map(chr, _symbols(np.frombuffer(t.encode("utf-32-le"), np.uint32), np.zeros(1, int))[0]))
    texts = ["".join(rng.choices("abcdeéßx .", k=rng.randrange(1, 900))) for _ in range(40)]
    texts = [t for t in map(clean, texts) if t]
    symbols = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    bounds = np.append(0, np.cumsum([len(t) for t in texts]))
    got = parsers.pieces(symbols, bounds)
    for i, text in enumerate(texts):
        for j, (_, sample) in enumerate(samples):
            assert got[i, j] == plain_pieces(clean(sample), text), text


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "123 !"), (4, "Ünd"), (None, "the cat")], "doc_id long, text string")
    samples = (("de", "der und die über"), ("en", "the cat and the dog"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, samples).collect()}
    assert [got[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert got[4][0] == "de" and got[None][0] == "en" and 0.5 <= got[None][1] <= 1
    assert {r.lang_pred for r in identify_languages(docs, ()).collect()} == {"und"}
    assert identify_languages(docs.limit(0), samples).count() == 0


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = run_language_id(spark, folder).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in rows) > 0.97 * len(rows) > 0
