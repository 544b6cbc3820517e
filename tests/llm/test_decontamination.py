"""Benchmark items in documents against plain Python over small made-up texts."""

import random
import re

from encore.llm.decontamination import find_items


def plain_shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_items_in_long_documents(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["da", "Ro", "mi", "été", "so", "la"]) + str(rng.randrange(40))
    text = lambda n: " ".join(word() for _ in range(n))
    items = [text(rng.randrange(6, 70)) for _ in range(60)] + ["one two", "", None, "tail item"]
    items.append(items[0])
    docs = []
    for item in items[:60]:
        before, after = text(rng.randrange(3000)), text(rng.randrange(900))
        words = item.split()
        words[rng.randrange(len(words))] = word()
        docs += [f"{before} {item.upper().replace('É', 'é')}, {after}", f"{before}\n{' '.join(words)}; {after}"]
    docs += ["", None, "One, two!", "one two three", text(20_000)]
    found = find_items(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id int, text string"),
        block_bytes=3000,
    ).collect()
    got = {(r.doc_id, r.item_id): r.containment for r in found}
    sets = [plain_shingles(t) for t in docs]
    want = {}
    for j, item in enumerate(map(plain_shingles, items)):
        for i, doc in enumerate(sets):
            if item and len(item & doc) >= 0.8 * len(item):
                want[i, j] = len(item & doc) / len(item)
    assert len(found) == len(got) and got == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_items(docs, items).count() == 1
    assert find_items(docs.limit(0), items).count() == 0
    assert find_items(docs, items.limit(0)).count() == 0
