"""Token ids as compact files in document order.

Ids are cut into blocks of ``BLOCK_IDS`` and stored by patched frame of
reference: the block's minimum is subtracted, the rest is packed at the bit
width that fits ``FITTING_SHARE`` of the ids, and the few larger ones go to an
exception list. Rows of the stored files are segments of whole documents with
an index of where each block starts, so any segment can be read alone.

Documents are range-partitioned by id and taken in blocks of bounded size, and
every distinct word is encoded once (see ``word_exchange``). Each block becomes
a shard; the shards and the segments within them follow ascending ids.

Defined results for odd rows: a NULL or empty text holds only the end id;
repeated rows and repeated ids are written one by one; NULL ids come first; an
empty table gives empty files; other columns are never read.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.llm.byte_bpe import document_ids, runs
from metroflow.llm.tables import stored
from metroflow.llm.word_exchange import AnsweredBlock, answer_words, block_words, per_block
from metroflow.operators.lookups import checked_broadcast

BLOCK_IDS = 1024
FITTING_SHARE = 0.95
SEGMENT_IDS = 1 << 16
END_ID = 1
WORDS_AT_ONCE = 1 << 9


def pack_block(ids: np.ndarray) -> bytes:
    """One block: minimum (4 bytes), bit width (1), ids (2), exceptions (2), packed bits, exception places and values."""
    least = int(ids.min())
    rest = (ids - least).astype(np.uint32)
    fitting = int(np.partition(rest, k := int(FITTING_SHARE * (len(rest) - 1)))[k])
    width = fitting.bit_length()
    large = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, dtype=np.int64)
    bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    head = b"".join(n.to_bytes(size, "little") for n, size in ((least, 4), (width, 1), (len(ids), 2), (len(large), 2)))
    return head + np.packbits(bits).tobytes() + large.astype("<u2").tobytes() + rest[large].astype("<u4").tobytes()


def unpack_block(data: bytes) -> np.ndarray:
    least, width, n, exceptions = (int.from_bytes(data[a:b], "little") for a, b in ((0, 4), (4, 5), (5, 7), (7, 9)))
    end = 9 + (n * width + 7) // 8
    bits = np.zeros((n, 32), dtype=np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data[9:end], dtype=np.uint8), count=n * width).reshape(n, width)
    ids = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    places = np.frombuffer(data[end : end + 2 * exceptions], dtype="<u2")
    ids[places] = np.frombuffer(data[end + 2 * exceptions : end + 6 * exceptions], dtype="<u4")
    return ids + np.uint32(least)


def write_token_files(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and store all documents; returns the stored segments.

    Columns: ``shard, ids_before`` (in the shard), ``n_ids, doc_ids, lengths,
    block_starts, blocks``. The tokenizer must split at white
    space and drop it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encoder():
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(words: list[str]) -> list[np.ndarray]:
            """Many words in one call, a line each: every id belongs to the word in which its piece starts."""
            found = []
            for at in range(0, len(words), WORDS_AT_ONCE):
                some = words[at : at + WORDS_AT_ONCE]
                lines = tokenizer.encode("\n".join(some), add_special_tokens=False)
                places = np.fromiter(map(itemgetter(0), lines.offsets), dtype=np.int64, count=len(lines))
                ends = np.cumsum(np.fromiter(map(len, some), dtype=np.int64, count=len(some)) + 1)
                found += np.split(np.array(lines.ids, dtype="<u4"), np.searchsorted(places, ends[:-1]))
            return found

        return encode

    fields = pa.schema(
        [("shard", pa.int64()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
         ("lengths", pa.list_(pa.int64())), ("block_starts", pa.list_(pa.int64())), ("blocks", pa.binary())]
    )

    def segments(shard: int, doc_ids: list, answered: AnsweredBlock) -> pa.Table:
        documents = [np.append(ids, np.uint32(END_ID)) for ids in document_ids(answered)]
        rows, before = [], 0
        for first, last in runs(np.array(list(map(len, documents))), SEGMENT_IDS):
            ids = np.concatenate(documents[first:last])
            blocks = [pack_block(ids[at : at + BLOCK_IDS]) for at in range(0, len(ids), BLOCK_IDS)]
            rows.append(
                {
                    "shard": shard, "ids_before": before, "n_ids": len(ids), "doc_ids": doc_ids[first:last],
                    "lengths": list(map(len, documents[first:last])),
                    "block_starts": np.cumsum([0, *map(len, blocks)])[:-1].tolist(), "blocks": b"".join(blocks),
                }
            )
            before += len(ids)
        return pa.Table.from_pylist(rows, schema=fields)

    text = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    words = block_words(text.repartitionByRange("id").sortWithinPartitions("id"), "id", "text")
    schema = "shard long, ids_before long, n_ids long, doc_ids array<long>, lengths array<long>, block_starts array<long>, blocks binary"
    return stored(per_block(words, answer_words(words, encoder), segments, schema), "token_files", compression="zstd")


def read_token_files(segments: DataFrame) -> DataFrame:
    """``id, start, n_tokens, ids_crc32`` of every document, from the stored segments.

    ``start`` counts the ids of all documents before it. Shards are summed
    first, so the running total over all shards has one row per shard.
    """
    sizes = segments.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                bounds = [*row["block_starts"], len(row["blocks"])]
                ids = np.concatenate([unpack_block(row["blocks"][a:b]) for a, b in zip(bounds, bounds[1:])])
                ends = np.cumsum(row["lengths"])
                sums = [zlib.crc32(part.astype("<u4").tobytes()) for part in np.split(ids, ends[:-1])]
                columns = [row["doc_ids"], row["start"] + ends - row["lengths"], row["lengths"], sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "start", "n_tokens", "ids_crc32"])

    placed = segments.join(checked_broadcast(shards), "shard").withColumn("start", F.col("shard_start") + F.col("ids_before"))
    return placed.select("start", "doc_ids", "lengths", "block_starts", "blocks").mapInArrow(
        documents, "id long, start long, n_tokens long, ids_crc32 long"
    )
