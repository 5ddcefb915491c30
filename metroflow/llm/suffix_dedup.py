"""Remove long passages that occur anywhere else in the corpus.

A byte goes when a string of ``length`` bytes that covers it also starts
somewhere else, in the same document or another. Overlaps count, and strings
are judged on the input.

1. Every string of the wanted length belongs to one anchor, the 32-byte gram
   with the smallest hash in it. Neighbouring strings of one anchor make a
   piece, and share a core of at least three quarters of the length. Equal
   strings lie in pieces of equal core, so a piece whose core occurs once has no
   repeats and goes no further.
2. Pieces of equal bytes are combined, and the text of one of them is cut out.
   Texts are dealt over shards by core, so equal strings meet in one shard.
3. Each shard sorts its suffixes by Larsson-Sadakane refinement: ranks by the
   first eight bytes, doubled by joining two ranks, and only among suffixes not
   yet told apart. It stops at the wanted length, where suffixes of equal rank
   are equal strings.
4. A passage in very many texts has as many different pieces at its edges, all
   of one core. Where they would overfill a shard, their strings are counted one
   by one instead, so no task holds all pieces of a core.

Pieces, and the strings of such crowded cores, are told apart by 64-bit hashes within
their core; strings within a shard by all their bytes.

Defined results for odd rows: a NULL or empty text has no bytes; every row is a
document of its own, also when its id is NULL or repeats; an empty table gives
an empty result; other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.llm.tables import stored
from metroflow.operators.indexing import with_row_index

LENGTH = 400
GRAM = 32
SHARD_BYTES = 1 << 20
# Strings looked at together; longer texts are taken in turns of this many.
STRINGS_AT_ONCE = 1 << 20
PIECES_AT_ONCE = 1 << 16
CUTS_AT_ONCE = 1 << 11
PLACE_BITS = 31


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every run of ``size`` values, by doubling."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * np.uint64(0x9E3779B97F4A7C15) + right) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def find_pieces(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the core, hash of all bytes, first string and number of strings of every piece of ``text``."""
    if len(text) < length:
        return (np.zeros(0, dtype=np.int64),) * 4
    strings = length // 4
    core = length - strings + 1
    grams, width, anchors = np.frombuffer(text, dtype=np.uint8).astype(np.uint64) + np.uint64(1), 1, None
    while 2 * width <= core:
        grams, width = _mix(grams[:-width], grams[width:]), 2 * width
        if width == GRAM:  # the place in the low bits: of equal grams the first one is the anchor
            low = np.uint64((1 << PLACE_BITS) - 1)
            anchors = _least((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1) & low
    anchors = anchors.astype(np.int64)
    slot = (anchors - np.arange(len(anchors))) // strings
    first = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(slot, prepend=-1) != 0))
    count, slot = np.diff(first, append=len(anchors)), slot[first]
    begin = anchors[first] - slot * strings
    key = _mix(_mix(grams[begin], grams[begin + core - width]), slot.astype(np.uint64))
    whole = _mix(_mix(_mix(grams[first], key), grams[first + count - 1 + length - width]), count.astype(np.uint64))
    return key.view(np.int64), whole.view(np.int64), first, count


def equal_suffixes(text: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """A rank for every place of ``text``: places have equal ranks when ``length`` bytes from them are equal.

    Places with fewer bytes left read on into zeros.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)])
    key = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + n]
    order = np.argsort(key)
    fresh = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]) != 0)
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.repeat(fresh, np.diff(fresh, append=n)) + 1
    open_places = order[np.repeat(np.diff(fresh, append=n) > 1, np.diff(fresh, append=n))]
    depth = 8
    while depth < length and len(open_places):
        step = min(depth, length - depth)
        ahead = open_places + step
        second = np.where(ahead < n, rank[np.minimum(ahead, n - 1)], 0)
        key = rank[open_places] * (n + 1) + second
        order = np.argsort(key)
        open_places, key = open_places[order], key[order]
        old = rank[open_places]
        group = np.flatnonzero(np.diff(old, prepend=-1))
        fresh = np.flatnonzero(np.diff(key, prepend=-1))
        sizes = np.diff(fresh, append=len(key))
        within = np.repeat(fresh, sizes) - np.repeat(group, np.diff(group, append=len(key)))
        rank[open_places] = old + within
        open_places = open_places[np.repeat(sizes > 1, sizes)]
        depth += step
    return rank


def _strings(cuts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every string of ``length`` bytes in ``cuts``: its cut, its place in it and its place in all cuts joined."""
    sizes = np.fromiter(map(len, cuts), dtype=np.int64, count=len(cuts))
    whole = np.maximum(sizes - length + 1, 0)  # places in a cut where a full string starts
    owner = np.repeat(np.arange(len(cuts)), whole)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(whole) - whole, whole)
    return owner, inside, (np.cumsum(sizes) - sizes)[owner] + inside


def repeated_runs(cuts: list[bytes], origins: np.ndarray, copied: np.ndarray, length: int = LENGTH) -> list[list[int]]:
    """Per cut, the flat list of starts and ends of bytes covered by repeated strings.

    ``origins`` tells where a cut begins in the corpus, so that two cuts over
    the same bytes are no repeat; ``copied`` marks cuts that occur in several places.
    """
    owner, inside, place = _strings(cuts, length)
    rank = equal_suffixes(np.frombuffer(b"".join(cuts), dtype=np.uint8), length)[place]
    origin = origins[owner] + inside
    order = np.argsort(rank)
    starts = np.flatnonzero(np.diff(rank[order], prepend=-1))
    apart = np.minimum.reduceat(origin[order], starts) != np.maximum.reduceat(origin[order], starts)
    apart |= np.logical_or.reduceat(copied[owner][order], starts)
    repeated = np.zeros(len(owner), dtype=bool)
    repeated[order] = np.repeat(apart, np.diff(starts, append=len(order)))
    found: list[list[int]] = [[] for _ in cuts]
    places = np.flatnonzero(repeated)
    breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(owner[places]) != 0)) + 1
    for run in np.split(places, breaks) if len(places) else []:
        found[owner[run[0]]] += [int(inside[run[0]]), int(inside[run[-1]]) + length]
    return found


def _pieces(length: int):
    names = ["key", "whole", "start", "strings", "row"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for row, text in zip(batch["row"].to_pylist(), batch["text"]):
                data = memoryview(text.as_buffer())
                for at in range(0, len(data) - length + 1, STRINGS_AT_ONCE):
                    key, whole, first, count = find_pieces(data[at : at + STRINGS_AT_ONCE + length - 1], length)
                    found.append((key, whole, first + at, count, np.full(len(key), row)))
                    size += len(key)
                    if size >= PIECES_AT_ONCE:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)
                        found, size = [], 0
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)

    return find


def _hashed_strings(length: int):
    names = ["key", "whole", "at", "string", "origin", "copied"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), CUTS_AT_ONCE):
                part = batch.slice(at, CUTS_AT_ONCE)
                cuts = part["cut"].to_pylist()
                owner, inside, place = _strings(cuts, length)
                grams, width = np.frombuffer(b"".join(cuts), dtype=np.uint8).astype(np.uint64) + np.uint64(1), 1
                while 2 * width <= length:
                    grams, width = _mix(grams[:-width], grams[width:]), 2 * width
                string = _mix(grams[place], grams[place + length - width]).view(np.int64)
                key, whole, origin, copied = (part[c].take(pa.array(owner)) for c in ("key", "whole", "origin", "copied"))
                origin = pa.array(origin.to_numpy() + inside)
                yield pa.RecordBatch.from_arrays([key, whole, pa.array(inside), pa.array(string), origin, copied], names)

    return find


def runs_by_counting(cuts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``key, whole, runs`` like ``repeated_runs``, for cores with any number of different pieces."""
    strings = cuts.select("key", "whole", "origin", "copied", "cut").mapInArrow(
        _hashed_strings(length), "key long, whole long, at long, string long, origin long, copied boolean"
    )
    repeated = (F.min("origin") != F.max("origin")) | F.max("copied")
    again = strings.groupBy("key", "string").agg(repeated.alias("again")).where("again").select("key", "string")
    # Stored, so that Spark can split a string that fills a large part of the join.
    again = stored(again, "suffix_repeated_strings", "zstd")
    places = strings.join(again, ["key", "string"]).groupBy("key", "whole").agg(F.array_sort(F.collect_set("at")).alias("at"))
    begins = F.filter("at", lambda x, i: (i == 0) | (F.get("at", i - 1) < x - 1))
    ends = F.filter("at", lambda x, i: (i == F.size("at") - 1) | (F.get("at", i + 1) > x + 1))
    return places.select("key", "whole", F.flatten(F.zip_with(begins, ends, lambda a, b: F.array(a, b + length))).alias("runs"))


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``row, spans``: starts and ends of the bytes to remove, for the rows that have any (columns ``row``, a number below 2^33, and ``text``)."""
    # Where bytes lie in the corpus, as one number: the row's number, then the place.
    origin = F.shiftleft("row", PLACE_BITS) + F.col("start")
    differ = F.min("origin") != F.max("origin")
    found = texts.mapInArrow(_pieces(length), "key long, whole long, start long, strings long, row long")
    pieces = stored(found.withColumn("origin", origin), "suffix_pieces", "zstd")
    # Stored, so that Spark can split a core that fills a large part of the join.
    twice = stored(pieces.groupBy("key").agg(differ.alias("twice")).where("twice").select("key"), "suffix_repeated_cores")
    pieces = stored(pieces.join(twice, "key"), "suffix_repeated_pieces", "zstd")
    distinct = pieces.groupBy("key", "whole").agg(
        F.min(F.struct("origin", "row", "start", "strings")).alias("one"), differ.alias("copied")
    )
    per_row = distinct.groupBy(F.col("one.row").alias("row")).agg(
        F.collect_list(F.struct("key", "whole", "copied", "one.origin", "one.start", "one.strings")).alias("found")
    )
    cuts = texts.join(per_row, "row").select("text", F.explode("found").alias("piece")).select(
        "piece.key", "piece.whole", "piece.copied", "piece.origin",
        F.substring("text", F.col("piece.start").cast("int") + 1, (F.col("piece.strings") + length - 1).cast("int")).alias("cut"),
    )
    cuts = stored(cuts, "suffix_cuts", "zstd")
    shards = cuts.count() * length // SHARD_BYTES + 1
    # One core per SHARD_BYTES of cuts at most. Spark sees the stored size and broadcasts the table only if it is small.
    crowded = stored(cuts.groupBy("key").count().where(F.col("count") * length > SHARD_BYTES).select("key"), "suffix_crowded_cores")

    def search(shard: pa.Table) -> pa.Table:
        runs = repeated_runs(shard["cut"].to_pylist(), shard["origin"].to_numpy(), shard["copied"].to_numpy(), length)
        return pa.table({"key": shard["key"], "whole": shard["whole"], "runs": pa.array(runs, pa.list_(pa.int64()))})

    few = cuts.join(crowded, "key", "left_anti")
    dealt = few.withColumn("shard", F.pmod("key", F.lit(shards))).groupBy("shard")
    runs = dealt.applyInArrow(search, "key long, whole long, runs array<long>").where(F.size("runs") > 0)
    if not crowded.isEmpty():
        runs = runs.unionByName(runs_by_counting(cuts.join(crowded, "key", "left_semi"), length))
    placed = pieces.select("row", "start", "key", "whole").join(runs, ["key", "whole"])
    return placed.groupBy("row").agg(F.flatten(F.collect_list(F.transform("runs", lambda x: x + F.col("start")))).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept`` (the bytes that remain) of every document.

    ``length`` must be at least 64.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text.cast("binary").alias("text"))
    texts = with_row_index(texts, "row", "zstd")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = []
                for row in batch.slice(at, 512).to_pylist():
                    data, merged = row["text"], []
                    for start, end in sorted(zip(row["spans"][::2], row["spans"][1::2])) if row["spans"] else []:
                        if merged and start <= merged[-1][1]:
                            merged[-1][1] = max(end, merged[-1][1])
                        else:
                            merged.append([start, end])
                    edges = [0, *(edge for span in merged for edge in span), len(data)]
                    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    rows.append((row["id"], len(data), len(data) - len(kept), len(merged), kept))
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = repeated_spans(texts.select("row", "text"), length)
    joined = texts.join(spans, "row", "left").select("id", "text", "spans")
    return joined.mapInArrow(cut_out, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
