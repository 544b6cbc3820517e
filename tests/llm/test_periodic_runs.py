"""Runs against a search through all periods of small made-up texts."""

import random
import re

from encore.llm.periodic_runs import collapse_runs, summarise_runs

SCHEMA = "doc_id long, text string, row int, runs string"


def texts(seed: int) -> list[str | None]:
    """Made-up texts with planted runs of many periods, overlapping ones and near misses."""
    rng = random.Random(seed)
    word = lambda k: rng.choice(["da", "ro", "été", "x", "y", "zz"][:k])
    out = [None, "", " \n ", "a", "a " * 23, "a " * 24, "b " + "a " * 400, "ab " * 500 + "c"]
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(1, 4)):
            turn = [word(rng.randrange(1, 7)) for _ in range(rng.randrange(1, 15))]
            length = rng.randrange(len(turn) * 2, len(turn) * 5 + 1)
            parts += [word(6) for _ in range(rng.randrange(4))] + (turn * 6)[:length]
        out.append(" ".join(parts))
    return out


def runs_of(words: list[str], min_words: int, min_turns: int) -> list[tuple[int, int, int]]:
    best = {}
    for period in range(1, len(words) // min_turns + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, min_turns * period):
                best.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1) if end > start + period else start + 1
    return sorted((start, length, period) for (start, length), period in best.items())


def test_runs_equal_a_search_through_all_periods(spark):
    for min_words, min_turns in ((24, 3), (6, 2)):
        rows = [(i, t, i, "x") for i, t in enumerate(texts(min_words))] + [(None, "q w " * 20, 1, None)] * 2
        got = collapse_runs(spark.createDataFrame(rows, SCHEMA), min_words, min_turns).collect()
        assert len(got) == len(rows)
        for r in got:
            words = re.findall(r"[^\x20\x09-\x0D]+", r.row.text or "")
            want = runs_of(words, min_words, min_turns)
            assert r.n_words == len(words) and sorted(map(tuple, r.runs)) == want, r.row.text
            gone = {i for start, length, period in want for i in range(start + period, start + length)}
            assert bytes(r.kept).decode() == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_summary_names_the_strongest_run(spark):
    text = " ".join(["a b c d e f g h"] * 3 + ["x y z"] + ["p q r"] * 9 + ["m"] + ["s t u"] * 9)
    docs = spark.createDataFrame([(1, text, 0, ""), (2, None, 0, "")], SCHEMA)
    one, two = summarise_runs(docs).orderBy("doc_id").collect()
    assert one[1:6] == (3, 27, 27, 3, 9000)
    assert two[1:6] == (0, None, None, None, None) and two.runs_sha256 == two.collapsed_sha256 and len(two.runs_sha256) == 64


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
