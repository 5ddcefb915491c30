"""Spelling variants grouped around the word they most likely stand for.

Letters are hashed to a few symbols, which turns every word of the vocabulary
into a reduced word. Two words that differ by one letter have reduced words
that are equal or differ by one symbol, so the one-edit neighbourhood of each
reduced word is generated in full and joined with the reduced vocabulary, and
the pairs found are verified on the original words. The number of symbols
follows the size of the vocabulary, so few words share a reduced word.

Nearness is mutual. The neighbourhood therefore holds deletions and higher
symbols only: the other half of each pair finds the insertions and lower ones.
Reduced words are joined by a 64-bit polynomial of their symbols, from which a
neighbour's follows in one step, however long the word is.

Defined results for odd rows: NULL texts and NULL words are left out; repeated
rows count each time; ties go to the smaller word in code-point order; an empty
table gives an empty result; other columns are never read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroflow.llm.byte_bpe import runs
from metroflow.llm.tables import stored

LETTERS = "A-Za-z\\u00C0-\\u00FF"
BASE = 0x9E3779B97F4A7C15  # odd, so that a factor of it can be taken back
LETTERS_AT_ONCE = 1 << 20


def lower_ascii(word: Column) -> Column:
    """Lower-case A-Z only."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(word) == F.char_length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, upper, upper.lower()))


def long_words(docs: DataFrame, min_length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, word``: every run of at least ``min_length`` letters in every text, lower-case in A-Z."""
    found = F.regexp_extract_all(F.col(f"`{text_col}`").cast("string"), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    words = docs.select(F.col(f"`{id_col}`").alias("id"), F.explode(found).alias("word"))
    return words.select("id", lower_ascii(F.col("word")).alias("word"))


def _reduced(words: list[str], symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per letter: its symbol (from 1), its place in the word, and the word's number."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return letters % np.uint64(symbols) + np.uint64(1), place, word


def neighbourhood(words: list[str], symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the reduced words, then codes in their neighbourhoods and the number of the word each belongs to.

    A code is the sum of ``symbol * BASE ** place`` modulo 2 ** 64.
    """
    symbol, place, word = _reduced(words, symbols)
    power = np.cumprod(np.append(np.uint64(1), np.full(place.max(initial=0), BASE, dtype=np.uint64)))[place]
    term = symbol * power
    upto = np.cumsum(term)
    ends = np.cumsum(np.bincount(word, minlength=len(words))) - 1
    code = np.diff(upto[ends], prepend=np.uint64(0))
    before = upto - term - (upto[ends] - code)[word]
    after = code[word] - before - term
    # Taking any letter out of a run of equal symbols gives the same word: only the first one is taken.
    first = (place == 0) | (symbol != np.roll(symbol, 1))
    codes = [code, (before + after * np.uint64(pow(BASE, -1, 1 << 64)))[first]]
    owners = [np.arange(len(words)), word[first]]
    for higher in range(2, symbols + 1):
        lower = symbol < higher
        codes.append(code[word[lower]] + (np.uint64(higher) - symbol[lower]) * power[lower])
        owners.append(word[lower])
    return code, np.concatenate(codes), np.concatenate(owners)


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    words = batch["word"].to_pylist()
    for start, end in runs(np.fromiter(map(len, words), dtype=np.int64, count=len(words)), LETTERS_AT_ONCE):
        yield batch.slice(start, end - start), words[start:end]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced letter, in both directions.

    ``vocabulary`` holds distinct words of at least one letter and their counts ``n``; returns
    ``word, near, near_n``.
    """
    size, shortest = vocabulary.agg(F.count("word"), F.min(F.char_length("word"))).first()
    # So many symbols that even the shortest words have about as many reduced words as there are words.
    symbols = min(max(4, math.ceil(size ** (1 / max(shortest or 1, 4)))), 256)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, words in _pieces(batch):
                codes = neighbourhood(words, symbols)[0].view(np.int64)
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(codes)], [*piece.schema.names, "code"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, words in _pieces(batch):
                _, codes, owners = neighbourhood(words, symbols)
                ids = piece["id"].to_numpy()[owners]
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(ids)], ["code", "id"])

    numbered = vocabulary.select(F.monotonically_increasing_id().alias("id"), "word", "n")
    coded = stored(numbered.mapInArrow(code, "id long, word string, n long, code long"), "reduced_words")
    found = coded.select("id", "word").mapInArrow(neighbours, "code long, id long")
    candidates = found.join(coded.withColumnsRenamed({"id": "near_id", "word": "near", "n": "near_n"}), "code")
    # Words with equal reduced words find each other, and themselves: one direction is enough.
    own = coded.select("id", "word", "n", F.col("code").alias("own_code"))
    pairs = candidates.join(own, "id").where(
        "(code <> own_code OR id < near_id) AND levenshtein(word, near, 1) = 1"
    )
    both = F.inline(
        F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    )
    return pairs.select(both)


def _last_forms(forms: DataFrame, steps: int) -> DataFrame:
    """Follow ``word, form`` to the last form, in chains of at most ``steps``; each round doubles the distance."""
    ahead = stored(forms, "word_forms")
    for _ in range(max(steps - 1, 0).bit_length()):
        onward = ahead.select(F.col("word").alias("form"), F.col("form").alias("next"))
        ahead = stored(ahead.join(onward, "form", "left").select("word", F.coalesce("next", "form").alias("form")), "word_forms")
    return ahead.select("word", F.col("form").alias("root"))


def group_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Every distinct word of the column ``word`` with its form and root: ``word, form, root, n, n_near, form_n``.

    Words are those of at least ``min_length`` letters found ``min_count`` times or more. A word's form is its most
    frequent near word, if that is at least ``times`` as frequent, else NULL. Its root is the last of its forms'
    forms, or the word itself.
    """
    counted = words.where(F.char_length("word") >= max(min_length, 1)).groupBy("word").agg(F.count("word").alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= min_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("near").alias("n_near"), best)
    frequent = -F.col("best.n") >= times * F.col("n")
    judged = stored(
        vocabulary.join(near, "word", "left").select(
            "word", F.when(frequent, F.col("best.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, -F.col("best.n")).alias("form_n"),
        ),
        "judged_words",
    )
    # Each form is at least ``times`` as frequent as the word before it, which bounds the chain.
    steps = int(math.log(max(judged.agg(F.max("n")).first()[0] or 1, 1), times)) + 1
    roots = _last_forms(judged.where("form IS NOT NULL").select("word", "form"), steps)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
