"""Byte-level BPE encoding and decoding of whole documents.

Encoding shuffles the distinct words of the corpus, encodes each once and puts
every document's ids together by position (see ``word_exchange``). Decoding
looks every id up in the table of token bytes.

Defined results for odd rows: a NULL or empty text has no ids and decodes to
empty bytes; repeated rows and NULL ids are encoded one by one; an empty table
gives an empty result; other columns are never read.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from metroflow.llm.word_exchange import AnsweredBlock, answer_words, block_words, per_document

# Pieces are cut by this pattern before merging, and never merge across a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words whose ids are put together at once; bounds a task's memory.
WORDS_AT_ONCE = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: a base64 token and a number per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Join the slices ``data[start : start + size]``."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return data[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)]


def sums_per_document(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive runs of ``lengths``."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges that cover ``sizes``, each summing to about ``limit`` or holding one larger item."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    bounds = [0, *cuts.tolist(), len(sizes)]
    return ((a, b) for a, b in zip(bounds, bounds[1:]) if b > a)


def token_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All token bytes joined in order of id, where each token starts, and its size."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
    return np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes


def decode_ids(ids: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> bytes:
    data, starts, sizes = table
    return gather(data, starts[ids], sizes[ids]).tobytes()


def document_ids(block: AnsweredBlock) -> Iterator[np.ndarray]:
    """The ids of each document of a block in turn."""
    starts, answers = np.cumsum(block.sizes) - block.sizes, block.answers.astype("<u4")
    ends = np.cumsum(block.entries)
    for first, last in runs(block.entries, WORDS_AT_ONCE):
        words = block.positions[ends[first] - block.entries[first] : ends[last - 1]]
        sizes = block.sizes[words]
        ids = gather(answers, starts[words], sizes)
        yield from np.split(ids, np.cumsum(sums_per_document(sizes, block.entries[first:last]))[:-1])


def _exchange(docs: DataFrame, ranks: dict[bytes, int], id_col: str, text_col: str, finish, schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encoder():
        import tiktoken

        bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        return lambda words: [np.array(bpe.encode_ordinary(w)) for w in words]

    blocks = block_words(docs, id_col, text_col)
    return per_document(blocks, answer_words(blocks, encoder), finish, schema)


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, tokens``: the ids of every document as little-endian unsigned 32-bit integers."""

    def finish(block: AnsweredBlock) -> list[pa.Array]:
        return [pa.array([ids.tobytes() for ids in document_ids(block)], pa.binary())]

    return _exchange(docs, ranks, id_col, text_col, finish, "tokens binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that the ids in ``tokens`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                found = [decode_ids(np.frombuffer(t.as_buffer(), dtype="<u4"), table) for t in part["tokens"]]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], [*part.schema.names, "decoded"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(look_up, f"{kinds}, decoded binary")


def round_trip_digests(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every document, decode its ids again, and keep only ``id, n_tokens, ids_sha256, decoded_sha256``."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def finish(block: AnsweredBlock) -> list[pa.Array]:
        table, found = token_table(shared.value), []
        for ids in document_ids(block):
            digests = (hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), decode_ids(ids, table)))
            found.append((len(ids), *digests))
        return [pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(), pa.string(), pa.string()))]

    return _exchange(docs, ranks, id_col, text_col, finish, "n_tokens long, ids_sha256 string, decoded_sha256 string")
