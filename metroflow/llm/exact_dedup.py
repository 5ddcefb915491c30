"""Exact duplicates through an extendible-hash index on shared files.

Texts are equal when they match byte for byte after every run of white space
(space, tab to carriage return) became one space. The upper bits of a 64-bit
hash of that text name a slot. A directory of slots starts with one bucket; as
long as a bucket would hold more texts than its capacity it is split in two,
doubling the directory when the bucket already has its full depth. A bucket is
therefore a contiguous range of keys of bounded size, and its owner task reads
its entries in key order, chains the texts that share a key and compares their
bytes. The finished index (one row per distinct text) is stored in the shared
folder, so a lost executor only repeats its own bucket.

Copies within one batch of rows are combined before the shuffle, so a text that
makes up a third of all rows reaches its owner once per batch, not once per row.

Defined results for odd rows: a NULL text counts as empty; rows that repeat an
id share its decision; NULL ids take part, but a non-NULL id stays before them;
an empty table gives an empty result; other columns are never read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.llm.tables import stored

WHITESPACE_RUN = "[ \\t-\\r]+"
# The directory has at most 2 ** MAX_DEPTH slots; this bounds what is broadcast.
MAX_DEPTH = 16
BUCKET_CAPACITY = 4096


def grow_directory(slot_loads: np.ndarray, capacity: int = BUCKET_CAPACITY) -> np.ndarray:
    """The bucket of every slot: ``slot_loads`` has the texts per finest slot (a power of two of them).

    Buckets are numbered in key order. A bucket of one slot is never split.
    """
    finest = len(slot_loads)
    before = np.concatenate([[0], np.cumsum(slot_loads)])
    directory = [(0, finest)]  # per slot of the current depth: the range of finest slots its bucket covers
    while True:
        overfull = {r for r in directory if before[r[1]] - before[r[0]] > capacity and r[1] - r[0] > 1}
        if not overfull:
            break
        width = finest // len(directory)
        if any(end - start == width for start, end in overfull):
            directory = [r for r in directory for _ in range(2)]
            width //= 2
        for slot, (start, end) in enumerate(directory):
            if (start, end) in overfull:
                middle = (start + end) // 2
                directory[slot] = (start, middle) if slot * width < middle else (middle, end)
    starts = np.zeros(finest, dtype=np.int64)
    starts[[start for start, _ in set(directory)]] = 1
    return np.cumsum(starts) - 1


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per distinct text of a batch: smallest id and number of rows."""
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(["bucket", "key", "text"]).aggregate(
            [("id", "min"), ("id", "count", pc.CountOptions(mode="all"))]
        )
        yield from groups.select(["bucket", "key", "text", "id_min", "id_count"]).rename_columns(
            ["bucket", "key", "text", "keep_id", "group_size"]
        ).to_batches()


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries in key order become one index row per distinct text."""
    key, chain = None, []
    names = ["bucket", "key", "text_sha256", "keep_id", "group_size"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]

    def rows(entries: list[list]) -> pa.RecordBatch:
        done = [(b, k, hashlib.sha256(text).hexdigest(), first, n) for b, k, text, first, n in entries]
        columns = zip(*done) if done else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    for batch in batches:
        done: list[list] = []
        for bucket, k, text, first, n in zip(*(column.to_pylist() for column in batch.columns)):
            if k != key:
                done += chain
                key, chain = k, []
            for entry in chain:
                if entry[2] == text:
                    entry[3] = min((x for x in (entry[3], first) if x is not None), default=None)
                    entry[4] += n
                    break
            else:
                chain.append([bucket, k, text, first, n])
        yield rows(done)
    yield rows(chain)


def build_index(docs: DataFrame, members: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Store the index of distinct texts: ``bucket, key, text_sha256, keep_id, group_size``."""
    slot = F.shiftright(F.col("key"), 64 - MAX_DEPTH) + (1 << (MAX_DEPTH - 1))
    loads = members.select("key").distinct().groupBy(slot.alias("slot")).count().toPandas()
    slot_loads = np.zeros(1 << MAX_DEPTH, dtype=np.int64)
    slot_loads[loads["slot"].to_numpy(dtype=np.int64)] = loads["count"].to_numpy()
    buckets = grow_directory(slot_loads)
    directory = docs.sparkSession.createDataFrame(
        pa.table({"slot": np.arange(len(buckets), dtype=np.int64), "bucket": buckets.astype(np.int64)})
    )
    entries = (
        docs.select(F.col(id_col).cast("long").alias("id"), normalised(text_col).alias("text"))
        .select("id", "text", F.xxhash64("text").alias("key"))
        .join(F.broadcast(directory), directory["slot"] == slot)
        .select("bucket", "key", F.col("text").cast("binary").alias("text"), "id")
        .mapInArrow(_combine, "bucket long, key long, text binary, keep_id long, group_size long")
    )
    index = (
        entries.repartition("bucket")
        .sortWithinPartitions("bucket", "key")
        .mapInArrow(_chain, "bucket long, key long, text_sha256 string, keep_id long, group_size long")
    )
    return stored(index, "exact_index")


def normalised(text_col: str):
    return F.regexp_replace(F.coalesce(F.col(text_col).cast("string"), F.lit("")), WHITESPACE_RUN, " ")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest id among equal texts, the row that stays.
    """
    text = docs.select(F.col(id_col).cast("long").alias("id"), normalised(text_col).alias("text"))
    members = stored(text.select("id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256")), "exact_members")
    index = build_index(docs, members, id_col, text_col)
    return members.join(index, ["key", "text_sha256"]).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
