"""Removal of repeated passages against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from metroflow.llm import suffix_dedup
from metroflow.llm.suffix_dedup import STRINGS_AT_ONCE, equal_suffixes, remove_repeats


def brute_force(texts: dict[int, bytes], length: int) -> dict[int, bytes]:
    seen: dict[bytes, int] = {}
    for text in texts.values():
        for at in range(len(text) - length + 1):
            seen[text[at : at + length]] = seen.get(text[at : at + length], 0) + 1
    kept = {}
    for i, text in texts.items():
        gone = {b for at in range(len(text) - length + 1) if seen[text[at : at + length]] > 1 for b in range(at, at + length)}
        kept[i] = bytes(c for at, c in enumerate(text) if at not in gone)
    return kept


def test_repeats_go_everywhere_and_nothing_else(spark):
    draw = random.Random(2)
    prose = lambda n: "".join(draw.choices("abcdefg é\n", k=n))
    passage, edge = prose(150), prose(99)
    texts = [
        prose(300) + passage + prose(80), passage + prose(200), prose(50) + edge, edge + prose(50), prose(20) + passage[:120],
        "z" * 500, prose(250) * 2, passage, passage, "", None, prose(3000),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.id: r for r in remove_repeats(docs, length=100).collect()}
    expected = brute_force({i: (t or "").encode() for i, t in enumerate(texts)}, 100)
    assert {i: bytes(r.kept) for i, r in got.items()} == expected
    assert all(r.n_bytes == r.n_removed + len(r.kept) for r in got.values())
    assert remove_repeats(docs.limit(0)).count() == 0


def test_ranks_tell_strings_of_the_length_apart():
    text = np.frombuffer(b"abcabcabcabd" * 9, dtype=np.uint8)
    rank = equal_suffixes(text, 20)
    whole = range(len(text) - 19)
    for a in whole:
        for b in whole:
            assert (rank[a] == rank[b]) == (text[a : a + 20].tobytes() == text[b : b + 20].tobytes())


def test_passage_across_the_turns_of_a_long_text(spark):
    draw = random.Random(5)
    prose = lambda n: "".join(draw.choices("abcdefgh", k=n))
    passage = prose(300)
    long_text = prose(STRINGS_AT_ONCE - 150) + "1" + passage + "2" + prose(5000)
    docs = spark.createDataFrame([(1, long_text), (2, "3" + passage + "4" + prose(90))], "doc_id long, text string")
    got = {r.id: (r.n_removed, r.n_spans, bytes(r.kept).decode()) for r in remove_repeats(docs, length=100).collect()}
    assert got[1] == (300, 1, long_text.replace(passage, ""))
    assert got[2][:2] == (300, 1)


def test_passage_with_many_neighbours_fills_no_shard(spark, monkeypatch):
    draw = random.Random(8)
    prose = lambda n: "".join(draw.choices("abcd", k=n))
    passage = prose(150)
    texts = {i: prose(40) + passage + prose(40) for i in range(3000)}
    search, most = suffix_dedup.repeated_runs, 1 << 18

    def bounded(cuts, *rest):
        assert sum(map(len, cuts)) <= most
        return search(cuts, *rest)

    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 1 << 16)
    monkeypatch.setattr(suffix_dedup, "repeated_runs", bounded)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.id: bytes(r.kept) for r in remove_repeats(docs, length=100).collect()}
    assert got == brute_force({i: t.encode() for i, t in texts.items()}, 100)


def test_rows_without_an_id_of_their_own_are_documents(spark):
    draw = random.Random(4)
    prose = lambda n: "".join(draw.choices("abcdefgh", k=n))
    same, unnamed, single = prose(150), prose(150), prose(150)
    rows = [(1, same), (1, same), (None, unnamed), (None, unnamed), (2, single)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.id or 0, r.n_removed) for r in remove_repeats(docs, length=100).collect())
    assert got == [(0, 150), (0, 150), (1, 150), (1, 150), (2, 0)]
