"""Quality rules: repetition rules and how well a public tokeniser fits the text.

Tokeniser fertility tells text from noise without a model of its own: prose splits into
tokens of a typical length, seldom needs the byte fallback and uses its tokens
with a typical entropy.  Markup, random strings and wrong encodings leave those
bands.  A vocabulary serves scripts and languages unevenly, so wide bands are stated
per script, and a language's own band for characters per token follows from all of its
documents: the median and four standard deviations, estimated from the quartiles.  Copies
and near-copies count once there, so that a text does not narrow the band by being repeated.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.pieces import MODEL_FILE, Encoder
from encore.llm.textblocks import SPACES, RangeHash, mix, text_blocks, word_bounds
from encore.session import materialize

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class Band:
    """Accepted ranges: characters per token, share of byte tokens, token entropy.

    Entropy is relative to that of a text whose tokens all differ, so that short and
    long texts compare; long texts use tokens again and again.
    """

    chars_per_token: tuple[float, float]
    byte_share: float
    entropy: tuple[float, float]


#: Bands by the script of most letters; see :func:`scripts`.
BANDS = {
    "latin": Band((1.5, 6.5), 0.05, (0.45, 1.0)),
    "cyrillic": Band((1.3, 6.0), 0.10, (0.45, 1.0)),
    "other": Band((0.4, 6.0), 0.70, (0.35, 1.0)),
    "none": Band((0.0, 0.0), 0.0, (0.0, 0.0)),
}

#: Half the width of a language's band in standard deviations.
SPREAD = 4.0
#: Least half width of a language's band in characters per token, a little less than prose needs.
LEAST_REACH = 0.15
#: Keys that one language's documents are dealt over.
PARTS = 256
#: With this many different documents, a language's band lies half-way between its script's and its own.
HALF_WAY = 100


class Tokenizer(Encoder):
    """Splits texts into the tokens that the vocabulary's own library gives them.

    No token reaches from a word into the space after it, so each different word, with the
    spaces before it, goes through the library once.
    """

    def __init__(self, path: str):
        import sentencepiece

        super().__init__(path)
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.zeros(len(self.vocabulary.text), bool)
        self.is_byte[self.vocabulary.bytes] = True

    def segment(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        # The library puts the first space back.
        units = [data[a + 1 : a + n].tobytes().decode() for a, n in zip(starts.tolist(), sizes.tolist())]
        tokens = self.model.encode(units, num_threads=1)
        # A space alone is no text to the library, but one token at a text's end.
        tokens = [t or [self.vocabulary.ids[b" "]] for t in tokens]
        bounds = np.append(0, np.cumsum([len(t) for t in tokens]))
        unused = np.zeros(len(units))
        return np.fromiter(chain.from_iterable(tokens), np.int64, int(bounds[-1])), bounds, unused, unused


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """One per worker process, so that partitions share the words it has seen."""
    return Tokenizer(path)


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values of each text."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[bounds])


def repeats(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items are equal to another one of their text, and which to an earlier one."""
    hashes = mix(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(hashes, kind="stable")
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = hashes[order][1:] == hashes[order][:-1]
    any_other, earlier = np.zeros(len(order), bool), np.zeros(len(order), bool)
    any_other[order] = same[1:] | same[:-1]
    earlier[order] = same[:-1]
    return any_other, earlier


def scripts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Script of most letters of each text: latin, cyrillic, other, or none."""
    small = data | 32
    counts = [
        per_text(((small >= 97) & (small <= 122) & (data < 128)) | ((data >= 0xC3) & (data <= 0xCA)), offsets),
        per_text((data >= 0xD0) & (data <= 0xD4), offsets),
        per_text(((data >= 0xCD) & (data <= 0xCF)) | (data >= 0xD5), offsets),
    ]
    return np.where(np.sum(counts, axis=0) > 0, np.argmax(counts, axis=0), 3)


def _measure(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(path)
        for rows, data, offsets in text_blocks(batches):
            size = len(rows)
            starts, ends = word_bounds(data, offsets)
            bounds = np.searchsorted(starts, offsets)
            n_words = np.diff(bounds)
            character = (data & 0xC0) != 0x80
            # Lines end at a line feed or with their text.
            feeds = np.flatnonzero(data == 10)
            line_starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], feeds + 1)
            line_starts = line_starts[line_starts < len(data)]
            line_text = np.searchsorted(offsets, line_starts, "right") - 1
            line_ends = np.minimum(np.append(feeds, len(data))[np.searchsorted(feeds, line_starts)], offsets[line_text + 1])
            worded = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
            line_text = line_text[worded]
            _, again = repeats(RangeHash(data)(line_starts[worded], line_ends[worded]), line_text)
            dup_lines = np.bincount(line_text[again], minlength=size)
            # Words in windows of three that occur twice or more.
            word_text = np.repeat(np.arange(size), n_words)
            windows = RangeHash(RangeHash(data)(starts, ends)).grams(3)
            whole = np.flatnonzero(word_text[2:] == word_text[:-2]) if len(starts) > 2 else np.zeros(0, np.int64)
            twice = np.zeros(len(starts) + 2, bool)
            twice[whole[repeats(windows[whole], word_text[whole])[0]]] = True
            # The smallest hash of a text's windows: two texts share it as often as they share windows.
            least = np.zeros(size, np.uint64)
            some = np.flatnonzero(n_words > 2)
            if len(some):
                edges = np.searchsorted(whole, bounds[some])
                least[some] = np.minimum.reduceat(windows[whole], edges)
            repeated = twice[: len(starts)].copy()
            for back in (1, 2):
                repeated[back:] |= twice[: len(starts) - back] if len(starts) > back else False

            flat, token_bounds = own.encode(data, offsets)[:2]
            n_tokens = np.diff(token_bounds)
            token_text = np.repeat(np.arange(size), n_tokens)
            key = np.sort((token_text << 32) | flat)
            edge = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
            counts = np.diff(np.append(edge, len(key)))
            total = np.maximum(n_tokens, 1)
            bits = np.log2(total) - np.bincount(key[edge] >> 32, counts * np.log2(np.maximum(counts, 1)), size) / total
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("lang"), rows.column("id"), n_words, per_text(character & ~SPACES[data], offsets), per_text(SYMBOLS[data], offsets),
                    dup_lines, per_text(repeated, bounds), n_tokens, per_text(character, offsets) / total,
                    np.bincount(token_text, own.is_byte[flat], size) / total,
                    np.where(n_tokens > 1, bits / np.log2(np.maximum(total, 2)), 1.0),
                    pa.array(np.array(list(BANDS))[scripts(data, offsets)]), least.view(np.int64),
                ],
                ["lang", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", "chars_per_token", "byte_share", "entropy", "script", "least_window"],
            )

    return run


def measure_quality(docs: DataFrame, vocabulary: str, bands: dict[str, Band] = BANDS, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts, tokeniser fertility and verdict of every document.

    ``vocabulary`` is the path of a SentencePiece model with byte fallback, readable by every
    executor.  ``base_failed``: fewer than 50 words, or over half of the words in
    repeated windows of three.  ``kept``: not failed, and within the bands of its
    script and its language.  A language's band narrows gradually from its script's as its documents
    grow in number.  A null text reads as empty, and so fails; documents without
    a language share one band.
    """
    found = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("")).alias("lang")).mapInArrow(
        _measure(vocabulary),
        f"lang string, doc_id {docs.schema[doc_id].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, n_tokens long, chars_per_token double, byte_share double, entropy double, script string, least_window long",
    )
    fits = F.lit(False)
    for script, band in bands.items():
        fits = fits | (
            (F.col("script") == script) & F.col("chars_per_token").between(*band.chars_per_token)
            & (F.col("byte_share") <= band.byte_share) & F.col("entropy").between(*band.entropy)
        )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = materialize(found.withColumn("base_failed", failed))
    usual = (
        found.where("not base_failed").groupBy("lang", "least_window").agg(F.avg("chars_per_token").alias("chars_per_token"))
        .groupBy("lang")
        .agg(F.percentile_approx("chars_per_token", [0.25, 0.5, 0.75]).alias("q"), F.count(F.lit(1)).alias("n"))
        .select("lang", (F.col("n") / (F.col("n") + HALF_WAY)).alias("trust"), F.col("q")[1].alias("middle"), F.greatest(F.lit(LEAST_REACH), SPREAD / 1.349 * (F.col("q")[2] - F.col("q")[0])).alias("reach"))
    )
    # The fewer documents a language has, the more its band gives way to its script's.
    limits = F.create_map(*[F.lit(x) for script, band in bands.items() for x in (script, band.chars_per_token[0])]), F.create_map(
        *[F.lit(x) for script, band in bands.items() for x in (script, band.chars_per_token[1])]
    )
    low, high = (
        F.col("trust") * (F.col("middle") + side * F.col("reach")) + (1 - F.col("trust")) * limit[F.col("script")]
        for side, limit in zip((-1, 1), limits)
    )
    near = F.coalesce(F.col("chars_per_token").between(low, high), F.lit(True))
    # Most documents can be in one language, so each language is dealt over several keys.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part")
    usual = usual.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part"))
    return found.select("*", part).join(usual, ["lang", "part"], "left").withColumn("kept", ~F.col("base_failed") & fits & near).drop("trust", "middle", "reach", "part", "least_window")


def run_quality_rules(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Quality counts and verdict of every document; ``tokenizers`` defaults to TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return measure_quality(docs, vocabulary).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "script", "n_tokens", "chars_per_token", "byte_share", "entropy",
    )
