"""Compute something once per distinct word of a corpus and bring it back to every document.

Texts are cut before single spaces and line ends that stand between two other
characters, and before punctuation that follows a letter. Each word carries its
leading space, and no split pattern that tells white space, letters and
punctuation apart can match across a cut. Then:

1. Documents are taken in blocks of bounded size. A block lists its distinct
   words, dealt over parts by a hash of the word, and each document becomes
   the positions of its words in that list.
2. Words are shuffled by part. The same word of all blocks meets in one task,
   where it is worked out once. A word that fills a third of the corpus arrives
   once per block.
3. The answers return to their block, where every document's words are looked
   up by position and put together in order.

The blocks are stored in the shared folder before the words leave, so both
halves of the join see the same positions even when tasks run again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.llm.tables import stored_in_buckets

BLOCK_BYTES = 32 << 20
PUNCTUATION = b".,;:!?"
# Distinct words of a part whose answers a task remembers before it starts afresh.
REMEMBERED_WORDS = 1 << 18

# Rows with a part list words, the others hold the documents of a block.
BLOCK_FIELDS = pa.schema(
    [
        ("block", pa.int64()), ("part", pa.int32()), ("sizes", pa.binary()), ("words", pa.binary()),
        ("ids", pa.list_(pa.int64())), ("text_sizes", pa.binary()), ("entries", pa.binary()), ("positions", pa.binary()),
        ("counts", pa.binary()),
    ]
)
BLOCK_SCHEMA = (
    "block long, part int, sizes binary, words binary, "
    "ids array<long>, text_sizes binary, entries binary, positions binary, counts binary"
)


def squeeze(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers as compressed bytes; equal bytes of neighbours lie side by side."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def expand(data: bytes, kind: type = np.int64) -> np.ndarray:
    """The numbers that ``squeeze`` was given."""
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 4 * n, "zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel().astype(kind, copy=False)


def word_starts(text: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where words begin in UTF-8 bytes that hold texts starting at ``text_starts`` (empty texts have no word).

    A word begins at each text, at each space or line end between two characters that
    are surely not white space, and at punctuation after a plain letter.
    """
    spaces = np.flatnonzero((text[1:-1] == 0x20) | (text[1:-1] == 0x0A)) + 1
    back = [text[np.maximum(spaces - n, 0)] for n in (1, 2, 3)]
    ahead = text[spaces + 1]
    blank = lambda byte: (byte == 0x20) | ((byte >= 0x09) & (byte <= 0x0D))
    # Lead bytes under which the other white-space characters of Unicode lie: never cut beside them.
    wide = lambda byte: (byte >= 0xE1) & (byte <= 0xE3)
    unsure = blank(back[0]) | blank(ahead) | (back[1] == 0xC2) | (ahead == 0xC2) | wide(back[2]) | wide(ahead)
    cut = np.zeros(len(text), dtype=bool)
    cut[spaces[~unsure]] = True
    lower = text[:-1] | 0x20
    cut[1:] |= (lower >= ord("a")) & (lower <= ord("z")) & np.isin(text[1:], np.frombuffer(PUNCTUATION, dtype=np.uint8))
    cut[text_starts[text_starts < len(text)]] = True
    return np.flatnonzero(cut)


def _spread(words: np.ndarray, starts: np.ndarray, parts: int) -> np.ndarray:
    """A part for each word, from its bytes alone."""
    if not len(starts):
        return np.zeros(0, dtype=np.int64)
    lengths = np.diff(starts, append=len(words))
    powers = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, dtype=np.uint64))
    place = np.arange(len(words)) - np.repeat(starts, lengths)
    mixed = np.add.reduceat((words.astype(np.uint64) + np.uint64(1)) * powers[place & 63], starts)
    mixed ^= mixed >> np.uint64(32)
    return ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(33)).astype(np.int64) % parts


def _index_block(ids: pa.Array, texts: pa.Array, block: int, parts: int, ordered: bool) -> pa.RecordBatch:
    data, starts = text_bytes(texts)
    cuts = word_starts(data, starts[:-1][np.diff(starts) > 0])
    offsets = np.append(cuts, len(data)).astype(np.int32)
    listed = pa.Array.from_buffers(
        pa.binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    ).dictionary_encode()
    distinct, used = listed.dictionary, listed.indices.to_numpy()
    distinct_bytes, distinct_starts = text_bytes(distinct)
    part = _spread(distinct_bytes, distinct_starts[:-1], parts)
    order = np.argsort(part, kind="stable")
    place = np.empty(len(order), dtype=np.uint32)
    place[order] = np.arange(len(order), dtype=np.uint32)
    rows = []
    for words in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []:
        joined, at = text_bytes(distinct.take(pa.array(words)))
        packed = pa.compress(joined.tobytes(), "zstd", asbytes=True)
        rows.append({"block": block, "part": int(part[words[0]]), "sizes": squeeze(np.diff(at)), "words": packed})
    entries, positions, counts = np.diff(np.searchsorted(cuts, starts)), place[used], None
    if not ordered:
        document = np.repeat(np.arange(len(texts)), entries)
        pairs, frequency = np.unique(document * max(len(distinct), 1) + positions, return_counts=True)
        document, positions = np.divmod(pairs, max(len(distinct), 1))
        entries, counts = np.bincount(document, minlength=len(texts)), squeeze(frequency)
        first = np.diff(document, prepend=-1) > 0
        positions = np.where(first, positions, np.diff(positions, prepend=0))  # steps from word to word are small
    rows.append(
        {
            "block": block, "ids": ids.to_pylist(), "text_sizes": squeeze(np.diff(starts)),
            "entries": squeeze(entries), "positions": squeeze(positions), "counts": counts,
        }
    )
    return pa.RecordBatch.from_pylist(rows, schema=BLOCK_FIELDS)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without NULLs, and where each value starts (one more at the end)."""
    starts = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def block_words(docs: DataFrame, id_col: str, text_col: str, ordered: bool = True) -> DataFrame:
    """Store documents as blocks (see the module's first step).

    ``ordered`` keeps the position of every word in turn; otherwise only how
    often each document has each word.
    """
    parts = max(16, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = np.cumsum(np.diff(text_bytes(batch["text"])[1], prepend=0)) if len(batch) else np.zeros(0)
            cuts = [0, *(np.flatnonzero(np.diff(ends[1:] // BLOCK_BYTES)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    part = batch.slice(start, end - start)
                    yield _index_block(part["id"], part["text"], block, parts, ordered)
                    block += 1

    text = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )
    return stored_in_buckets(text.mapInArrow(index, BLOCK_SCHEMA), "word_blocks", "block", parts)


def answer_words(blocks: DataFrame, make_answer: Callable[[], Callable[[list[str]], list[np.ndarray]]]) -> DataFrame:
    """Work out every distinct word once: ``block, part, sizes, answers`` in the order of the block's words.

    ``make_answer`` is called in each task and returns a function from words to
    one array of unsigned 32-bit numbers each.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, known, part = make_answer(), {}, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:  # no word is in two parts
                    known, part = {}, row["part"]
                words = _unpack_words(row["sizes"], row["words"])
                new = [w for w in words if w not in known]
                if len(known) + len(new) > REMEMBERED_WORDS:
                    known, new = {}, words
                known.update(zip(new, (a.astype("<u4").tobytes() for a in work(new))))
                answers = list(map(known.__getitem__, words))
                sizes = np.fromiter(map(len, answers), dtype=np.int64, count=len(answers)) // 4
                numbers = np.frombuffer(b"".join(answers), dtype="<u4")
                columns = [[row["block"]], [row["part"]], [squeeze(sizes)], [squeeze(numbers)]]
                kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], ["block", "part", "sizes", "answers"]
                )

    words = blocks.where("part IS NOT NULL").select("block", "part", "sizes", "words")
    return (
        words.repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(answer, "block long, part int, sizes binary, answers binary")
    )


def _unpack_words(sizes: bytes, words: bytes) -> list[str]:
    ends = np.concatenate([[0], np.cumsum(expand(sizes))])
    data = pa.decompress(words, int(ends[-1]), "zstd")
    return pa.Array.from_buffers(pa.string(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), data]).to_pylist()


@dataclass
class AnsweredBlock:
    """The documents of a block and the answers to its words."""

    text_sizes: np.ndarray  # bytes per document
    entries: np.ndarray  # entries of ``positions`` per document
    positions: np.ndarray  # places of the documents' words in the block's list
    counts: np.ndarray | None  # how often the document has the word, when order was not kept
    sizes: np.ndarray  # numbers per answer
    answers: np.ndarray  # all answers, joined


def per_block(
    blocks: DataFrame, answers: DataFrame, finish: Callable[[int, list, AnsweredBlock], pa.Table], schema: str
) -> DataFrame:
    """Bring answers back to their blocks, where ``finish`` makes rows of ``schema`` from the block's number and document ids."""

    def join(documents: pa.Table, replies: pa.Table) -> pa.Table:
        replies = replies.sort_by("part")
        none = np.zeros(0, dtype=np.int64)
        sizes, found = (np.concatenate([none, *map(expand, replies[c].to_pylist())]) for c in ("sizes", "answers"))
        row = documents.to_pylist()[0]
        text_sizes, entries = expand(row["text_sizes"]), expand(row["entries"])
        positions = expand(row["positions"], np.uint32)
        counts = None
        if row["counts"] is not None:
            counts, walked = expand(row["counts"]), np.concatenate([[0], np.cumsum(positions, dtype=np.int64)])
            positions = walked[1:] - np.repeat(walked[np.cumsum(entries) - entries], entries)
        return finish(row["block"], row["ids"], AnsweredBlock(text_sizes, entries, positions, counts, sizes, found))

    documents = blocks.where("part IS NULL").select("block", "ids", "text_sizes", "entries", "positions", "counts")
    return documents.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(join, schema)


def per_document(
    blocks: DataFrame, answers: DataFrame, finish: Callable[[AnsweredBlock], list[pa.Array]], schema: str
) -> DataFrame:
    """Like ``per_block``, with one row per document: its ``id`` and the columns that ``finish`` makes."""
    names = ["id", *[field.split()[0] for field in schema.split(",")]]

    def rows(block: int, ids: list, answered: AnsweredBlock) -> pa.Table:
        return pa.Table.from_arrays([pa.array(ids, pa.int64()), *finish(answered)], names)

    return per_block(blocks, answers, rows, f"id long, {schema}")
