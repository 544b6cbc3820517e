"""Identify a document's language by cross-parsing.

Each language has a sample of labelled text, whose substrings a suffix automaton
accepts.  A document is parsed greedily into the longest pieces that the sample
holds; the fewer pieces it needs, the better the sample predicts it.  The count is normalised
to bits per character, an estimate of cross-entropy, and the lowest one wins.

The automata are dense tables, so thousands of stretches of text, each up to
``LANE`` characters long, are parsed together, one character a step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.automata import SuffixAutomaton
from encore.llm.textblocks import ragged, text_blocks

#: Characters of labelled text that each language learns from, taken in pieces from many documents.
SAMPLE_CHARS = 20_000
PIECE_CHARS = 200
LANE = 256
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Small letter of every code point that is a letter, 32 for all others."""
    small = (c.lower() if c.isalpha() else " " for c in map(chr, range(0x110000)))
    return np.fromiter((ord(s) if len(s) == 1 else ord(s[0]) for s in small), np.uint32, 0x110000)


def _symbols(points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Small letters with one space for anything between them, and each text's range."""
    letters = _letters()[points]
    keep = letters != 32
    keep[1:] |= letters[:-1] != 32
    return letters[keep], np.append(0, np.cumsum(keep))[offsets]


class Parsers:
    """The suffix automata of all languages as one transition table."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        texts = [_symbols(np.frombuffer(t.encode("utf-32-le"), np.uint32), np.zeros(1, np.int64))[0] for _, t in samples]
        alphabet = np.unique(np.concatenate(texts)) if texts else np.zeros(0, np.uint32)
        self.code = np.zeros(0x110000, np.int32)  # 0: in no sample
        self.code[alphabet] = np.arange(1, len(alphabet) + 1)
        self.width = len(alphabet) + 1
        self.bits = np.array([np.log2(max(2, len(t))) for t in texts])
        tables, self.starts, size = [], [], 0
        for text in texts:
            automaton = SuffixAutomaton()
            automaton.add(0, self.code[text].tolist())
            # A missing transition starts a new piece: the complement of where that leads.
            # The last state, before any text and after a symbol of no sample, has no others.
            start = size + len(automaton.next)
            restart = np.full(self.width, start)
            for symbol, state in automaton.next[0].items():
                restart[symbol] = size + state
            table = np.tile(~restart, (len(automaton.next) + 1, 1))
            for state, following in enumerate(automaton.next):
                for symbol, target in following.items():
                    table[state, symbol] = size + target
            tables.append(table.astype(np.int32))
            self.starts.append(start)
            size += len(table)
        self.table = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)

    def pieces(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Number of pieces of each text (rows) in each language (columns)."""
        lengths = np.diff(bounds)
        lanes = -(-lengths // LANE)
        text = np.repeat(np.arange(len(lengths)), lanes)
        start = bounds[text] + LANE * ragged(np.zeros(len(lanes), np.int64), lanes)
        size = np.minimum(bounds[text + 1] - start, LANE)
        order = np.argsort(-size, kind="stable")
        text, start, size = text[order], start[order], size[order]
        codes = self.code[symbols]
        state = np.tile(np.array(self.starts, np.int64), (len(start), 1))
        count = np.zeros(state.shape, np.int64)
        for step in range(int(size.max(initial=0))):
            live = int(np.searchsorted(-size, -step, "left"))
            to = self.table[state[:live] * self.width + codes[start[:live] + step][:, None]]
            new = to < 0
            count[:live] += new
            state[:live] = np.where(new, ~to, to)
        return np.stack([np.bincount(text, count[:, i], len(lengths)) for i in range(len(self.starts))], 1)


@lru_cache(maxsize=2)
def _parsers(samples: tuple[tuple[str, str], ...]) -> Parsers:
    """Built once per worker process."""
    return Parsers(samples)


def _identify(samples: tuple[tuple[str, str], ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsers = _parsers(samples)
        for rows, data, offsets in text_blocks(batches):
            points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
            symbols, bounds = _symbols(points, np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets])
            letters = np.diff(np.append(0, np.cumsum(symbols != 32))[bounds])
            lang, score = np.full(len(rows), UNKNOWN, object), np.zeros(len(rows))
            some = np.flatnonzero(letters)
            if len(some) and parsers.languages:
                cost = (parsers.pieces(symbols, bounds) * parsers.bits)[some]
                lang[some] = np.array(parsers.languages, object)[cost.argmin(1)]
                best = np.sort(cost, 1)[:, :2]
                score[some] = best[:, 1] / best.sum(1) if best.shape[1] > 1 else 1.0
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(lang, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    return run


def language_samples(labelled: DataFrame, lang: str = "lang", text: str = "text", chars: int = SAMPLE_CHARS) -> tuple[tuple[str, str], ...]:
    """About ``chars`` characters of labelled text per language, from pieces of many documents.

    Documents are picked by a hash of their text, so that the choice doesn't depend on the
    order of the rows; the sample per language has a fixed size however many there are.
    """
    rows = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    # Short texts give less than a piece each, so more documents are drawn than full pieces would need.
    draws = 4 * chars // PIECE_CHARS
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return ()
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    picked = F.lit(False)
    for name, count in counts.items():
        picked = picked | ((F.col("lang") == name) & (place < int(min(1.0, draws / count) * (1 << 40))))
    start = F.pmod(F.hash("text"), F.greatest(F.length("text") - PIECE_CHARS, F.lit(1))) + 1
    pieces = rows.where(picked).select("lang", place.alias("place"), F.substring(F.col("text"), start, F.lit(PIECE_CHARS)).alias("piece")).distinct()
    drawn: dict[str, list[str]] = {name: [] for name in counts}
    for r in sorted(pieces.collect()):
        drawn[r.lang].append(r.piece)
    return tuple((name, "\n".join(drawn[name])[:chars]) for name in sorted(drawn) if drawn[name])


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every document, from its text alone.

    ``score`` is the runner-up's share of the two lowest costs: 0.5 for a tie, more the
    clearer the winner.  Texts without a letter, null or empty ones too, are ``und``
    with score 0; among equal costs the first language in alphabetical order wins.
    """
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        _identify(samples), f"doc_id {docs.schema[doc_id].dataType.simpleString()}, lang_pred string, score double"
    )


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def run_language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is never learned from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    samples = language_samples(docs.where(fold("doc_id", 3) != 1))
    return identify_languages(docs, samples).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
