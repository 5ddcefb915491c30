"""Near-duplicates by SimHash, found through covering-code anchors.

A document's 64-bit fingerprint has a bit set when more than half of its word
shingles' hashes have it set. Two fingerprints within ``MAX_DISTANCE`` (3) bits
of each other agree up to one bit in at least one 32-bit half. Each half is
covered by a perfect code: the [31, 26] Hamming code with the last bit free, so
every half lies within one bit of exactly one code word, its home anchor. Every
fingerprint is copied to all anchors within covering radius plus threshold
(1 + 1 bits, at most 17 per half); a pair then always meets at a home anchor of
one of them, and only anchors with a home member are compared. No pair of
linked fingerprints is missed.

Documents with equal fingerprints are one entry. Within an anchor, a search
from member to member yields at most one link per member, never all pairs. An
anchor with very many members is split before they are moved: up to three
different bits leave one of the other half's four bytes equal, so its members are
dealt out by each of those bytes and compared where one agrees.

Defined results for odd rows: a NULL or empty text has fingerprint zero and
links like any other; NULL ids take part without naming a component; repeated
rows get equal results; an empty table gives an empty result; other columns are
never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroflow.llm.components import smallest_reachable
from metroflow.llm.tables import stored

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DISTANCE = 3
# Hashes whose bits are counted at once.
CHUNK = 1 << 16
# Anchors with more members than this are split over tasks.
LARGE_GROUP = 4096


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """Unsigned SimHash of UTF-8 text: ASCII letters lower-cased, words split at ASCII white space."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle, 0) + 1
    ends = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    spans = map(slice, starts[:last].tolist(), ends.tolist())
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED)), dtype=np.uint64, count=last
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, last, CHUNK):
        part = hashes[at : at + CHUNK]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > last, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fingerprint`` (the 64 bits as a signed long) of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), dtype=np.uint64, count=len(batch))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(marks.view(np.int64))], ["id", "fingerprint"])

    text = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return text.mapInArrow(measure, "id long, fingerprint long")


def _flips() -> np.ndarray:
    """Per syndrome: the bit masks that turn a 31-bit word into the code words within two bits; the first leads home."""
    table = np.zeros((32, 16), dtype=np.uint64)
    for s in range(1, 32):
        pairs = [(1 << (i - 1)) | (1 << ((i ^ s) - 1)) for i in range(1, 32) if i < i ^ s]
        table[s] = [1 << (s - 1), *pairs]
    return table


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of 32-bit words: rows of 17 code words within two bits (code words repeat their own), home first."""
    low = half & np.uint64(0x7FFFFFFF)
    syndrome = np.zeros(len(half), dtype=np.int64)
    for bit in range(31):
        syndrome ^= np.where((low >> np.uint64(bit)) & np.uint64(1), bit + 1, 0)
    near = half[:, None] ^ _flips()[syndrome]
    other_last_bit = near[:, :1] ^ np.uint64(1 << 31)
    return np.concatenate([near, other_last_bit], axis=1), syndrome == 0


def _replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
        for half in (0, 1):
            near, on_code = anchors((marks >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF))
            home = np.zeros(near.shape, dtype=bool)
            home[:, 0] = True
            wanted = np.ones(near.shape, dtype=bool)
            wanted[on_code, 1:16] = False  # a code word has no other code word within two bits
            keys = (near | np.uint64(half << 32)).astype(np.int64)
            copies = np.broadcast_to(marks.view(np.int64)[:, None], near.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[wanted]), pa.array(home[wanted]), pa.array(copies[wanted])], ["anchor", "home", "fingerprint"]
            )


def link_members(marks: np.ndarray, distance: int = MAX_DISTANCE) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all of ``marks`` (distinct, unsigned) reachable from one another: one per member found."""
    links, rest = [], marks
    while len(rest) > 1:
        queue, rest = [rest[:1]], rest[1:]
        while queue and len(rest):
            for mark in queue.pop():
                near = np.bitwise_count(rest ^ mark) <= distance
                if near.any():
                    found, rest = rest[near], rest[~near]
                    links.append((np.full(len(found), mark), found))
                    queue.append(found)
    return links


def _compare(distance: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, dtype=t) for t in (np.int64, bool, np.int64)]
        for batch in _with_end(batches):
            new = held if batch is None else [
                np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)
            ]
            place, home, mark = new
            bounds = np.flatnonzero(np.diff(place)) + 1
            starts = np.concatenate([[0], bounds]).astype(np.int64)
            if not len(place):
                continue
            if batch is not None:  # the last place may go on in the next batch
                held = [c[starts[-1] :] for c in new]
                ends, starts = starts[1:], starts[:-1]
            else:
                ends = np.concatenate([bounds, [len(place)]])
            if not len(starts):
                continue
            lived_in = np.logical_or.reduceat(home[: ends[-1]], starts)
            links = []
            for i in np.flatnonzero(lived_in & (ends - starts > 1)):
                links += link_members(np.unique(mark[starts[i] : ends[i]].view(np.uint64)), distance)
            if links:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*links))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return compare


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _places(crowded: Column) -> Column:
    """Where a copy is compared: at its whole anchor, or at a crowded one by each byte of the half the anchor leaves out."""
    anchor, mark = F.col("anchor"), F.col("fingerprint")
    other = F.when(F.shiftright(anchor, 32) == 1, mark).otherwise(F.shiftrightunsigned(mark, 32))
    parts = [F.shiftrightunsigned(other, 8 * byte).bitwiseAND(F.lit(255)) + (256 * byte + 1) for byte in range(4)]
    whole = F.shiftleft(anchor, 11)
    return F.explode(F.when(crowded, F.array(*[whole + part for part in parts])).otherwise(F.array(whole)))


def near_links(marks: DataFrame, distance: int = MAX_DISTANCE, large_group: int = LARGE_GROUP) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``distance`` (at most 3) bits.

    Anchors with more than ``large_group`` members are split; the links' groups are the same for any value.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the anchors cover distances from 0 to {MAX_DISTANCE}")
    copies = marks.select("fingerprint").mapInArrow(_replicate, "anchor long, home boolean, fingerprint long")
    crowded = copies.groupBy("anchor").count().where(F.col("count") > large_group).select("anchor", F.lit(True).alias("crowded"))
    # Stored first, so that Spark knows its size when it plans the join and moves no copies for a few anchors.
    crowded = stored(crowded, "simhash_crowded_anchors")
    return (
        copies.join(crowded, "anchor", "left")
        .select(_places(F.col("crowded")).alias("place"), "home", "fingerprint")
        .repartition("place")
        .sortWithinPartitions("place")
        .mapInArrow(_compare(distance), "a long, b long")
    )


def near_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: ``id, fingerprint`` (16 hexadecimal digits), ``component_id`` (smallest id reachable)."""
    members = stored(fingerprints(docs, id_col, text_col, shingle), "simhash_fingerprints")
    distinct = stored(members.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash_distinct")
    roots = smallest_reachable(near_links(distinct, distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    components = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(components, "root").select("fingerprint", "component_id")
    return members.join(named, "fingerprint").select(
        "id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
