"""Segmentations against brute force, and exact round trips of odd texts."""

import os
import random

import numpy as np

from encore.llm.pieces import MODEL_FILE, Encoder, decode_texts, encode_texts, encoder

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def all_segmentations(vocabulary, text: bytes):
    """Scores and ids of every segmentation that keeps spaces at the start of a piece."""
    if not text:
        yield 0.0, []
    for end in range(1, len(text) + 1):
        piece = text[:end]
        if b" " in piece.lstrip(b" "):
            break
        i = vocabulary.ids.get(piece, int(vocabulary.bytes[piece[0]]) if end == 1 else None)
        if i is not None:
            for score, rest in all_segmentations(vocabulary, text[end:]):
                yield score + float(vocabulary.score[i]), [i, *rest]


def test_n_best_matches_brute_force(spark):
    vocabulary = encoder(MODEL).vocabulary
    texts = ["hello wörld", "aa  b", "the", "x", "日 a", "in the"]
    rows = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), MODEL, 5).collect()
    for r in rows:
        want = sorted(all_segmentations(vocabulary, b" " + texts[r.doc_id].encode()), key=lambda s: -s[0])[:5]
        got = [(r.score, r.ids)]
        for other in r.alternatives:
            ids = list(r.ids)
            for e in sorted(other.edits, key=lambda e: -e.start):
                ids[e.start : e.stop] = e.ids
            got.append((other.score, ids))
        assert [round(s, 6) for s, _ in got] == [round(s, 6) for s, _ in want], texts[r.doc_id]
        assert len({tuple(i) for _, i in got}) == len(got)
        for score, ids in got:
            assert abs(sum(vocabulary.score[i] for i in ids) - score) < 1e-6


def test_round_trips(spark):
    rng = random.Random(4)
    texts = ["", None, " ", "  two  spaces  ", "▁mark ▁", "a\tb\r\n\n", "😀 🇩🇪 \x00", "x" * 3000, "<s> </s> <0x41>"]
    texts += ["".join(chr(rng.choice([32, 65, 97, 233, 0x4E2D, 0x1F600, 10])) for _ in range(rng.randrange(200))) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = encode_texts(docs, MODEL)
    assert all(r.exact for r in encoded.collect())
    assert {r.doc_id: r.text for r in decode_texts(encoded, MODEL).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert encode_texts(docs.limit(0), MODEL).count() == 0


def test_ids_do_not_depend_on_the_search_for_second_bests():
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    texts = ["the cat sat on the mat", "", "unbelievably ünüsual wörds", "the cat again, and new words"]
    data = [t.encode() for t in texts]
    block = np.frombuffer(b"".join(data), np.uint8), np.append(0, np.cumsum([len(d) for d in data]))
    whole, plain = Encoder(path), Encoder(path, second_best=False)
    for _ in range(2):  # the second time all words are known
        for a, b in zip(whole.encode(*block)[:2], plain.encode(*block)[:2]):
            assert np.array_equal(a, b)
    assert np.isfinite(whole.score).all() and np.array_equal(whole.score, plain.score) and np.isnan(plain.loss).all()
