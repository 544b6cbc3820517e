"""SimHash groups against plain Python over small made-up texts."""

import random
import re

import numpy as np
import pytest
import xxhash

from encore.llm.simhash_dedup import near_duplicates, near_links


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks, bits):
    group = list(range(len(marks)))
    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= bits and group[i] != group[j]:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return group


def test_near_duplicates(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("ÀBCdefghijkl") + str(rng.randrange(30))
    texts = [" ".join(word() for _ in range(rng.randrange(1, 9))) for _ in range(20)]
    base = [word() for _ in range(400)]
    for _ in range(30):
        near = list(base)
        near[rng.randrange(400)] = "Other"
        texts.append("\n".join(near))
    texts += [texts[0], None, "", " \t", "one two three", "ONE two  three"]
    rows = list(enumerate(texts))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    marks = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(marks, 4)
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {
        i: (marks[i], groups.index(groups[i])) for i in range(len(texts))
    }


@pytest.mark.parametrize("crowd", [8192, 40])
def test_links_find_every_pair_within_four_bits(spark, crowd):
    rng = random.Random(6)
    marks = []
    for _ in range(60):
        one = rng.getrandbits(64)
        marks += [one] + [one ^ sum(1 << b for b in rng.sample(range(64), 4)) for _ in range(3)]
    centre = rng.getrandbits(64)
    marks += [centre ^ (1 << i) ^ (1 << j) for i in range(20) for j in range(i)]
    marks = sorted(set(marks))
    signed = np.array(marks, np.uint64).view(np.int64).tolist()
    links = near_links(spark.createDataFrame([(m,) for m in signed], "fingerprint long"), 4, crowd).collect()
    assert all(((r.A ^ r.B) % 2**64).bit_count() <= 4 for r in links)
    at = {m: i for i, m in enumerate(signed)}
    group = list(range(len(marks)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for r in links:
        a, b = sorted((top(at[r.A]), top(at[r.B])))
        group[b] = a
    assert [top(i) for i in range(len(marks))] == plain_groups(marks, 4)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
