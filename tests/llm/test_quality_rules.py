"""Quality counts against plain Python over small made-up texts."""

import os
import random
import re

from encore.llm.pieces import MODEL_FILE
from encore.llm.quality_rules import measure_quality, run_quality_rules


#: For made-up texts with more long words than usual.
LONG_WORDS = (
    "government information development international university department education community management "
    "environment performance technology association individual production opportunity particularly understanding"
).split()


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_counts_and_verdict(spark, tmp_path):
    rng = random.Random(1)
    prose = "The people who live near the old river often walk along its banks and talk about the weather of the day ".split()
    texts = ["", None, " \n\n ", "a", "x y z x y z", "日本語 の 文 です\nнет # да\nнет # да", "one\n\none\none\r\n two|two "]
    texts += ["\n".join(" ".join(rng.choices(prose, k=rng.randrange(12))) for _ in range(12)) for _ in range(20)]
    article = (
        "Bread is made from flour, water and salt. Bakers mix these by hand or with a machine, let the dough rest for an hour, "
        "then shape it into loaves. While the oven warms up, they cover every loaf with a cloth. Some add seeds, others prefer nuts; "
        "in the north many people like rye, which gives a darker crumb. After forty minutes it should sound hollow when tapped."
    )
    noise = " ".join("".join(rng.choice("#$%&xqzjkw0123456789") for _ in range(12)) for _ in range(80))
    texts += [article, noise]
    spark.createDataFrame([(i, t, "en" if i % 2 else None) for i, t in enumerate(texts)], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in run_quality_rules(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(text), text
        assert not (r.base_failed and r.kept)
    assert got[len(texts) - 2].kept and not got[len(texts) - 1].kept and not got[len(texts) - 1].base_failed


def test_copies_do_not_reject_other_documents(spark, tmp_path):
    # Made-up articles: one stands 300 times, exactly or with a new last word, beside 120 different ones.
    rng = random.Random(2)
    words = "The people who live near the old river often walk along its banks and talk about the weather of each day".split()
    article = lambda: " ".join(rng.choices(words, k=150))
    copied = article()
    texts = [copied] * 150 + [f"{copied} {rng.choice(words)}" for _ in range(150)] + [article() for _ in range(120)]
    spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = run_quality_rules(spark, str(tmp_path)).where("not base_failed").collect()
    assert len(rows) == len(texts) and all(r.kept for r in rows)


def test_bands_narrow_gradually(spark):
    """A made-up outlier among ever more equal documents: its verdict changes once, and not at a fixed number of them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    rng = random.Random(4)
    words = "The people who live near the old river often walk along its banks and talk about the weather of each day".split()
    usual = [" ".join(rng.choices(words, k=150)) for _ in range(1500)]
    # Longer words than the others', so more characters to a token.
    outlier = " ".join(rng.sample(rng.choices(words, k=126) + rng.choices(LONG_WORDS, k=24), 150))
    verdicts = []
    for number in (0, 30, 99, 101, 1500):
        rows = [(-1, outlier, "en"), *((i, text, "en") for i, text in enumerate(usual[:number]))]
        kept = measure_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), vocabulary)
        verdicts.append(kept.where("doc_id = -1").first().kept)
    assert verdicts[0] and not verdicts[-1] and verdicts == sorted(verdicts, reverse=True) and verdicts[2] == verdicts[3]
    assert measure_quality(spark.createDataFrame([], "doc_id long, text string, lang string"), vocabulary).count() == 0
