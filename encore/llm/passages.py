"""Bring equal passages of a corpus together without moving the corpus.

A *window* is a fixed number of consecutive items (bytes or words) of one
document.  Two equal windows also agree in the smallest hash of the short grams
inside them, so that hash routes windows to their possible twins.  Neighbouring
windows mostly have the same smallest hash and travel as one *stretch*, about
one row per 85 bytes.  All stretches are sorted by route once; those whose route occurs
once in the corpus are dropped on the way.  Of the others each distinct text goes to
one shard, where an index of the caller's choice compares windows exactly.

Equal stretches lie side by side after sorting.  If a route has no others, they repeat as a
whole and there is nothing to compare; else only the first of them is read and indexed.
Thousands of copies thus cost no more than one.  A passage with countless different
surroundings leaves many distinct stretches on one route; beyond ``crowd`` of them its windows
are dealt out one by one, by their own 128-bit hash, and counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.textblocks import RangeHash, binary_slices, mix, ragged, spaced, text_blocks, word_bounds
from encore.session import materialize

LAST_ID = 2**63 - 1  # stands for a null id, which counts as the largest
HELD_ROWS = 1 << 16  # a task looks at this many stretches of a route at once


@dataclass(frozen=True)
class Windows:
    """How texts are cut: windows of ``size`` words or bytes, routed by grams of ``gram``."""

    size: int
    gram: int
    words: bool
    crowd: int = 16_384
    shard_bytes: int = 1 << 19

    def items(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The items of a block (bytes, or one 64-bit hash per word) and each document's range."""
        if not self.words:
            return data, offsets
        starts, ends = word_bounds(data, offsets)
        return RangeHash(data)(starts, ends), np.searchsorted(starts, offsets)


#: Finds repeated windows in one shard: (contents, counts, first ids) to, for each
#: content, rows of (content's number, first window, end window, smallest id).
Compare = Callable[[list[np.ndarray], np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Documents as structs, with the two columns that tell rows apart, even if ids repeat or are null."""
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(LAST_ID)).alias("id"),
        F.xxhash64(F.col(f"`{text}`")).alias("mark"),
    )


def with_own_ids(docs: DataFrame, doc_id: str) -> tuple[DataFrame, str]:
    """Documents with an id that no two rows share, and the name of that new column.

    It is ``doc_id``, but rows whose id is null or stands on other rows too get numbers beyond all
    ids below 2**62.  Only such rows make it necessary to write the documents once.
    """
    own = "own_id"
    while own in docs.columns:
        own += "_"
    number = F.col(f"`{doc_id}`").cast("long")
    shared = materialize(docs.groupBy(number.alias("shared")).agg(F.count(F.lit(1)).alias("n")).where("n > 1 or shared is null").select("shared"))
    if shared.isEmpty():
        return docs.withColumn(own, number), own
    numbered = materialize(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), number.alias("id"), F.monotonically_increasing_id().alias("n")))
    joined = numbered.join(shared.withColumn("again", F.lit(True)), F.col("id").eqNullSafe(F.col("shared")), "left")
    return joined.select("row.*", F.when(F.col("again"), F.col("n") + (1 << 62)).otherwise(F.col("id")).alias(own)), own


def _blocks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Blocks of the texts inside the rows' structs.

    The texts are taken out here and not by Spark, so that all joins with the documents need the same
    columns and share one shuffle.
    """
    for batch in batches:
        yield from text_blocks([batch.append_column("text", batch.column("row").field(text))])


def stretches(items: np.ndarray, bounds: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """Start, number of windows, route, content hash and times of every stretch of a block.

    ``times`` is 2 if the stretch may hold two equal windows itself, as periodic text
    does: then the gram that routes it leaves a window and is still its smallest.
    """
    size, gram = windows.size, windows.gram
    hashed = RangeHash(items)
    grams = low = hashed.grams(gram)
    left = size - gram + 1
    if len(low) < left:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),)
    width = 1
    while width * 2 <= left:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < left:
        low = np.minimum(low[: len(low) - (left - width)], low[left - width :])
    lengths = np.diff(bounds)
    inner = np.maximum(lengths - size + 1, 0)
    whole = np.zeros(len(low), bool)
    whole[ragged(bounds[:-1], inner)] = True
    border = np.ones(len(low) + 1, bool)
    border[1:-1] = (low[1:] != low[:-1]) | (whole[1:] != whole[:-1])
    border[bounds[:-1][inner > 0]] = True
    edges = np.flatnonzero(border)
    starts, counts = edges[:-1], np.diff(edges)
    kept = whole[starts]
    starts, counts = starts[kept], counts[kept]
    again = np.zeros(len(low), np.int64)
    np.cumsum(grams[: len(low) - 1] == low[1:], out=again[1:])
    times = 1 + (again[starts + counts - 1] > again[starts])
    return starts, counts, low[starts], hashed(starts, starts + counts + size - 1), times


def _find(windows: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            items, bounds = windows.items(data, offsets)
            starts, counts, route, content, times = stretches(items, bounds, windows)
            doc = np.searchsorted(bounds, starts, "right") - 1
            ids, marks = rows.column("id").to_numpy(), rows.column("mark").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [route.view(np.int64), content.view(np.int64), ids[doc], marks[doc], (starts - bounds[doc]) << 32 | counts << 1 | (times - 1)],
                ["route", "content", "id", "mark", "place"],
            )

    return run


def _on_shared_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the stretches of routes that occur more than once, from rows sorted by all columns.

    If all stretches of a route are equal, they are ``settled``: each repeats as a whole, and ``first``
    is the smallest id that has it.  Else the first of equal stretches leads them: ``lead`` is 2 if there
    are more, else 1, and 0 for the others.  Rows that are equal throughout become one, with ``copies`` 2.
    A route of more than ``HELD_ROWS`` rows passes in parts and is never settled here.
    """
    rows = context = np.zeros((5, 0), np.int64)
    for batch in chain(batches, [None]):
        if batch is not None:
            rows = np.concatenate([rows, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        stop = rows.shape[1]
        if batch is not None and stop:
            stop = int(np.searchsorted(rows[0], rows[0, -1])) or (stop - 1 if stop > HELD_ROWS else 0)
        if not stop:
            continue
        around = np.concatenate([context, rows[:, : stop + 1]], axis=1)
        same = around[:, 1:] == around[:, :-1]
        edge = np.zeros((5, 1), bool)
        before = np.concatenate([edge[:, context.shape[1] :], same], axis=1)[:, :stop]
        after = np.concatenate([same, edge[:, rows.shape[1] - stop :][:, :1]], axis=1)[:, -stop:]
        route, content, ids, marks, place = rows[:, :stop]
        inside = place & 1 > 0
        lead = np.where(before[0] & before[1], 0, 1 + (after[0] & after[1]))
        opens = np.flatnonzero(~before[0] | (np.arange(stop) == 0))
        group = np.repeat(np.arange(len(opens)), np.diff(np.append(opens, stop)))
        alike = (np.bincount(group, lead > 0) == 1) & (np.bincount(group, inside) == 0)
        alike[0] &= not before[0, 0]
        alike[-1] &= not after[0, -1]
        out = np.flatnonzero((before[0] | after[0] | inside) & ~before.all(axis=0))
        small = [x[out].astype(np.int32) for x in (place >> 32, (place & 0xFFFFFFFF) >> 1, lead, 1 + after.all(axis=0))]
        yield pa.RecordBatch.from_arrays(
            [route[out], content[out], ids[out], marks[out], *small, ids[opens][group][out], pa.array(alike[group][out])],
            ["route", "content", "id", "mark", "start", "windows", "lead", "copies", "first", "settled"],
        )
        context, rows = rows[:, stop - 1 : stop], rows[:, stop:]


def _wanted(rows: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The document and the fields of every wanted stretch of a block of documents."""
    wanted = rows.column("wanted")
    doc = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
    return doc, {f.name: wanted.flatten().field(f.name).to_numpy() for f in wanted.type.value_type}


def _read(windows: Windows, text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the wanted stretches out of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for rows, data, offsets in _blocks(batches, text):
            # Rows with equal ids and texts follow each other; one of them is enough.
            keys = list(zip(rows.column("id").to_pylist(), rows.column("mark").to_pylist()))
            fresh = np.array([key != before for before, key in zip([last, *keys], keys)])
            last = keys[-1]
            doc, of = _wanted(rows)
            kept = fresh[doc]
            doc, of = doc[kept], {k: v[kept] for k, v in of.items()}
            if windows.words:
                starts, ends = word_bounds(data, offsets)
                first = np.searchsorted(starts, offsets)[doc] + of["start"]
                begin, end = starts[first], ends[first + of["windows"] + windows.size - 2]
            else:
                begin = offsets[doc] + of["start"]
                end = begin + of["windows"] + windows.size - 1
            yield pa.RecordBatch.from_arrays(
                [of["route"], of["content"], of["lead"].astype(np.int64), rows.column("id").to_numpy()[doc], binary_slices(data, begin, end - begin)],
                ["route", "content", "copies", "first", "bytes"],
            )

    return run


def _deal(windows: Windows, text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Name every window of the wanted stretches by a 128-bit hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in _blocks(batches, text):
            items, bounds = windows.items(data, offsets)
            doc, of = _wanted(rows)
            each = of["windows"].astype(np.int64)
            one, doc = ragged(bounds[doc] + of["start"], each), np.repeat(doc, each)
            hashed = RangeHash(items)
            name = hashed(one, one + windows.size)
            check = mix(hashed(one + 1, one + windows.size) ^ hashed(one, one + windows.size - 1))
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").to_numpy()[doc], rows.column("mark").to_numpy()[doc], (one - bounds[doc]).astype(np.int32), name.view(np.int64), check.view(np.int64), np.repeat(of["copies"], each)],
                ["id", "mark", "start", "name", "check", "copies"],
            )

    return run


def _compare(windows: Windows, compare: Compare) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        route, content = table["route"].to_numpy(), table["content"].to_numpy()
        pick = np.unique(np.stack([route, content]), axis=1, return_index=True)[1]
        table = table.take(pick)
        texts = table["bytes"].to_pylist()
        data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.append(0, np.cumsum([len(t) for t in texts]))
        items, bounds = windows.items(data, offsets)
        parts = [items[a:b] for a, b in zip(bounds, bounds[1:])]
        number, start, end, first = compare(parts, table["copies"].to_numpy(), table["first"].to_numpy())
        return pa.table({"route": route[pick][number], "content": content[pick][number], "from": start.astype(np.int32), "to": end.astype(np.int32), "first": first})

    return run


def repeated_windows(docs: DataFrame, windows: Windows, compare: Compare, earlier: bool, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Ranges of windows that repeat: per distinct (id, mark) an array of (from, to).

    With ``earlier`` a window counts only if a document with a smaller id has it
    too, else if it starts anywhere else in the corpus.
    """
    keyed = _keyed(docs, doc_id, text)
    columns = ["route", "content", "id", "mark", "place"]
    found = keyed.select("id", "mark", F.col("row").getField(text).alias("text")).mapInArrow(_find(windows), "route long, content long, id long, mark long, place long")
    shared = materialize(
        found.repartition("route").sortWithinPartitions(*columns).mapInArrow(
            _on_shared_routes,
            "route long, content long, id long, mark long, start int, windows int, lead int, copies int, first long, settled boolean",
        )
    )
    settled, open_ = shared.where("settled"), shared.where("not settled").drop("first", "settled")
    leads = open_.where("lead > 0")
    crowded = materialize(leads.groupBy("route").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > windows.crowd).select("route"))

    def with_texts(stretches: DataFrame) -> DataFrame:
        wanted = F.collect_list(F.struct("start", "windows", "route", "content", "lead", "copies")).alias("wanted")
        return keyed.join(stretches.groupBy("id", "mark").agg(wanted), ["id", "mark"])

    volume = leads.agg(F.sum(F.col("windows") + windows.size)).first()[0] or 0
    shards = max(1, -(-volume * (8 if windows.words else 1) // windows.shard_bytes))
    compared = (
        with_texts(leads.join(crowded, "route", "left_anti"))
        .mapInArrow(_read(windows, text), "route long, content long, copies long, first long, bytes binary")
        .withColumn("shard", F.pmod("route", F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(_compare(windows, compare), "route long, content long, from int, to int, first long")
    )
    ranges = settled.select("id", "mark", F.col("start").alias("from"), (F.col("start") + F.col("windows")).alias("to"), "first").unionByName(
        open_.select("id", "mark", "start", "route", "content").join(compared, ["route", "content"])
        .select("id", "mark", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"), "first")
    )
    if not crowded.isEmpty():
        single = with_texts(open_.join(crowded, "route", "left_semi")).mapInArrow(
            _deal(windows, text), "id long, mark long, start int, name long, check long, copies int"
        ).distinct()
        counted = single.groupBy("name", "check").agg(F.sum("copies").alias("_n"), F.min("id").alias("first")).where("_n > 1")
        ranges = ranges.unionByName(
            single.join(counted, ["name", "check"]).select("id", "mark", F.col("start").alias("from"), (F.col("start") + 1).alias("to"), "first")
        )
    if earlier:
        ranges = ranges.where("first < id")
    return ranges.groupBy("id", "mark").agg(F.collect_list(F.struct("from", "to")).alias("ranges"))


def _cut(windows: Windows, text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in _blocks(batches, text):
            if windows.words:
                starts, ends = word_bounds(data, offsets)
                bounds = np.searchsorted(starts, offsets)
            else:
                starts, bounds = None, offsets
            size = int(bounds[-1])
            ranges = rows.column("ranges")
            counts = np.diff(ranges.offsets.to_numpy())
            if ranges.null_count:
                counts[ranges.is_null().to_numpy(zero_copy_only=False)] = 0
            shift = np.repeat(bounds[:-1], counts)
            flat = ranges.flatten()
            change = np.bincount(flat.field("from").to_numpy() + shift, minlength=size + 1)[: size + 1]
            change = change - np.bincount(flat.field("to").to_numpy() + shift + windows.size - 1, minlength=size + 1)[: size + 1]
            gone = np.cumsum(change)[:size] > 0
            total = np.append(0, np.cumsum(gone))
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            inner = bounds[:-1][np.diff(bounds) > 0]
            opens[inner] = gone[inner]
            spans = np.append(0, np.cumsum(opens))
            left = np.append(0, np.cumsum(~gone))[bounds]
            if windows.words:
                out, begins = spaced(data, starts[~gone], ends[~gone])
                cuts = begins[left]
                lengths = np.maximum(np.diff(cuts) - 1, 0)  # without the last space
                kept = binary_slices(out, cuts[:-1], lengths)
            else:
                kept = binary_slices(data[~gone], left[:-1], np.diff(left))
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), np.diff(bounds), np.diff(total[bounds]), np.diff(spans[bounds]), kept],
                ["row", "n_items", "n_removed", "n_spans", "kept"],
            )

    return run


def remove_repeats(docs: DataFrame, windows: Windows, compare: Compare, earlier: bool, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the items that repeated windows cover.

    Returns the input row as the struct ``row`` (so no column name can clash),
    ``n_items``, ``n_removed``, ``n_spans`` (runs of removed items) and ``kept``,
    the UTF-8 bytes left; words are joined by one space.
    """
    ranges = repeated_windows(docs, windows, compare, earlier, doc_id, text)
    joined = _keyed(docs, doc_id, text).join(ranges, ["id", "mark"], "left")
    kind = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(_cut(windows, text), f"row {kind}, n_items long, n_removed long, n_spans long, kept binary")
