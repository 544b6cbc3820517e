"""Find software and content licences in documents.

The words of known licence texts are indexed in one generalised suffix automaton.
A document's words stream through it, which gives the longest licence passage that
ends at each word (matching statistics).  Long matches of one licence in the right order
are chained over small gaps, and a chain that covers enough of the licence's
text is reported with its span.  In a notice of one line a single word can name another
licence, so no gap is allowed there; where passages overlap, the longest decides.  Fixed phrases that name a licence are found too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.automata import SuffixAutomaton
from encore.llm.textblocks import LOWER, PUNCTUATION, HashSet, RangeHash, hash_words, text_blocks, word_bounds

#: Phrases that name a licence, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices and licence texts by label; a label can have several.
TEMPLATES = (
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or substantial portions of
    the Software."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""),
    ("apache-2", """Unless required by applicable law or agreed to in writing, software distributed under the License is
    distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
    License for the specific language governing permissions and limitations under the License."""),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
    option) any later version."""),
    ("lgpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
    your option) any later version."""),
    ("lgpl", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
    Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at
    your option) any later version."""),
    ("agpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
    your option) any later version."""),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("gpl-2", "licensed under the GNU General Public License, version 2"),
    ("lgpl-3", "licensed under the GNU Lesser General Public License, version 3"),
    ("lgpl-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("agpl-3", "licensed under the GNU Affero General Public License, version 3"),
    ("mpl-2", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
    MPL was not distributed with this file, You can obtain one at"""),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nd", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc-sa", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("cc-by-nc-nd", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
)


def licence_words(text: str) -> list[str]:
    """Lower-cased words of ASCII letters and digits and any characters beyond ASCII."""
    lower = text.translate({c: c + 32 for c in range(ord("A"), ord("Z") + 1)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@dataclass(frozen=True)
class LicenceRules:
    """``least``: words of a match; ``gap``: words between chained matches; ``covered``: share of the text.

    A gap is at most a quarter of the licence's text; a text under ``short`` words allows none.
    """

    phrases: tuple = tuple(PHRASES.items())
    templates: tuple = TEMPLATES
    least: int = 4
    gap: int = 12
    short: int = 20
    covered: float = 0.8


@dataclass
class _Index:
    rules: LicenceRules
    words: HashSet = field(init=False)
    phrases: list = field(init=False)
    automaton: SuffixAutomaton = field(init=False)
    sizes: list = field(init=False)

    def __post_init__(self) -> None:
        texts = [licence_words(t) for _, t in self.rules.templates]
        phrases = [(licence_words(p), label) for p, label in self.rules.phrases]
        self.words = HashSet(hash_words(sorted({w for t in [*texts, *(p for p, _ in phrases)] for w in t})))
        number = lambda ws: (np.searchsorted(self.words.values, hash_words(ws)) + 1).tolist()
        self.phrases = [(number(p), label) for p, label in phrases]
        self.sizes = [len(t) for t in texts]
        self.automaton = SuffixAutomaton()
        for i, text in enumerate(texts):
            self.automaton.add(i, number(text))
        self.automaton.locate()

    def spans(self, runs: list[tuple[int, list[int]]]) -> list[tuple[str, int, int, float]]:
        """Chain the matches of one document's runs of known words: (label, from, to, share)."""
        pieces = defaultdict(list)
        for start, run in runs:
            for end, length, state in self.automaton.matches(run, self.rules.least):
                for template, at in self.automaton.places[state].items():
                    pieces[template].append((start + end - length, start + end, at - length, at))
        found = []
        for template, parts in pieces.items():
            parts.sort()
            size = self.sizes[template]
            gap = min(self.rules.gap, size // 4) if size >= self.rules.short else 0
            chains: list[tuple[int, int]] = []  # words covered and first word, by last part
            for i, (begin, _, low, _) in enumerate(parts):
                best, j = (0, begin), i - 1
                while j >= 0 and parts[j][0] >= begin - gap - size:
                    if 0 <= begin - parts[j][1] <= gap and parts[j][3] <= low:
                        best = max(best, chains[j], key=lambda c: c[0])
                    j -= 1
                chains.append((best[0] + parts[i][1] - begin, best[1]))
            by_start: dict[int, tuple[float, int]] = {}
            for (covered, first), part in zip(chains, parts):
                share = covered / size
                if share >= self.rules.covered:
                    by_start[first] = max(by_start.get(first, (0, 0)), (share, part[1]))
            label = self.rules.templates[template][0]
            found += [(share * size, (label, first, last, share)) for first, (share, last) in by_start.items()]
        return longest(found)


def longest(found: list[tuple[float, tuple[str, int, int, float]]]) -> list[tuple[str, int, int, float]]:
    """Of (words, span) that overlap, the spans with the most words, then the largest share."""
    groups: list[list] = []
    stop = -1
    for words, span in sorted(found, key=lambda f: f[1][1:3]):
        if span[1] >= stop:
            groups.append([])
        groups[-1].append(((round(words), span[3]), span))
        stop = max(stop, span[2])
    out = set()
    for group in groups:
        kept: list = []
        for rank, span in sorted(group, reverse=True):
            if all(span[2] <= s[1] or s[2] <= span[1] or rank == r for r, s in kept):
                kept.append((rank, span))
        out.update(s for _, s in kept)
    return sorted(out, key=lambda s: (s[1], s[2], s[0]))


@lru_cache(maxsize=4)
def _index(rules: LicenceRules) -> _Index:
    """Built once per worker process."""
    return _Index(rules)


SPAN = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())])


def _scan(rules: LicenceRules):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(rules)
        for rows, data, offsets in text_blocks(batches):
            data = LOWER[data]
            starts, ends = word_bounds(data, offsets, PUNCTUATION)
            bounds = np.searchsorted(starts, offsets)
            at, number = index.words.find(RangeHash(data)(starts, ends))
            ids = np.zeros(len(starts) + 8, np.int64)
            ids[at] = number + 1
            size = len(rows)
            count, first, last = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.full(size, -1)
            labels: list[set[str]] = [set() for _ in range(size)]
            doc_of = np.searchsorted(bounds, at, "right") - 1
            for phrase, label in index.phrases:
                hit = np.ones(len(at), bool)
                for i, word in enumerate(phrase):
                    hit &= ids[np.minimum(at + i, len(ids) - 1)] == word
                hit &= at + len(phrase) <= bounds[doc_of + 1]
                doc = doc_of[hit]
                np.add.at(count, doc, 1)
                np.minimum.at(first, doc, at[hit] - bounds[doc])
                np.maximum.at(last, doc, at[hit] - bounds[doc])
                for d in np.unique(doc):
                    labels[d].add(label)
            # Runs of licence words that are long enough for a match.
            new = np.ones(len(at) + 1, bool)
            new[1:-1] = (np.diff(at) != 1) | (np.diff(doc_of) != 0)
            edge = np.flatnonzero(new)
            long = np.diff(edge) >= rules.least
            runs = defaultdict(list)
            for a, b in zip(edge[:-1][long].tolist(), edge[1:][long].tolist()):
                runs[int(doc_of[a])].append((int(at[a] - bounds[doc_of[a]]), ids[at[a:b]].tolist()))
            spans = [index.spans(runs[d]) if d in runs else [] for d in range(size)]
            none = count == 0
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id"), np.diff(bounds), count,
                    pa.array(first, mask=none), pa.array(last, mask=none),
                    pa.array([sorted(x) for x in labels], pa.list_(pa.string())),
                    pa.array([[dict(zip(("label", "start", "end", "share"), s)) for s in x] for x in spans], pa.list_(SPAN)),
                ],
                ["doc_id", "n_words", "n_phrases", "first_word", "last_word", "named", "spans"],
            )

    return run


def scan_licenses(docs: DataFrame, rules: LicenceRules = LicenceRules(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence phrases and licence texts in every document.

    ``n_phrases`` places name a licence by a fixed phrase, at words ``first_word`` to
    ``last_word`` (counted from 0; null without any); ``named`` has their labels.
    ``spans`` lists the passages that cover a licence's text, with the share of it that
    they cover.  A null text reads as empty.
    """
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        _scan(rules),
        f"doc_id {docs.schema[doc_id].dataType.simpleString()}, n_words long, n_phrases long, first_word long, last_word long, "
        "named array<string>, spans array<struct<label:string,start:long,end:long,share:double>>",
    )


def run_license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = F.array_sort(F.array_union("named", F.col("spans.label")))
    share = F.array_max(F.col("spans.share"))
    return scan_licenses(docs).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("named", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_phrases") > 0, 1.0).otherwise(F.coalesce(share, F.lit(0.0))).alias("score"),
        "spans",
    )
