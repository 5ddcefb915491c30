"""Every document operator against brute force or an exact round trip, on small rows with odd cases.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from metroflow.llm import byte_bpe, exact_dedup, language, mixing, quality, secrets, simhash, token_counts, token_files

WORDS = "the of and river stone 12 x! café über <|endoftext|> it's".split()
SCHEMA = "doc_id long, text string, source string, lang string, kept boolean, bucket string"


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    texts = [" ".join(draw.choices(WORDS, k=n)) for n in (1, 2, 3, 60, 60, 400, 20_000)]
    odd = [None, "", " ", "a   b  c\t\nd", "  lead", "trail  ", "　 x \xa0 y", "same\nsame\nsame", "漢字 漢字", "a\x1cb \x85 c"]
    return [*texts, *odd, texts[4], texts[4].replace(" ", "\n"), texts[5] + " end"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "en", None, "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_quality_signals_match_brute_force(docs, empty):
    got = {r.doc.doc_id: r for r in quality.score_quality(docs).collect()}
    for i, text in enumerate(made_up_texts()):
        words = words_of(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {at + k for at, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        expected = (len(words), sum(map(len, words)), sum(c in quality.SYMBOLS for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)
    assert quality.score_quality(empty).count() == 0


def test_exact_groups_match_brute_force(docs, empty):
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(made_up_texts()):
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(i)
    expected = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert set(map(tuple, exact_dedup.exact_groups(docs).collect())) == expected
    assert exact_dedup.exact_groups(empty).count() == 0


def test_directory_splits_overfull_buckets_only():
    loads = np.array([9, 0, 0, 0, 1, 1, 1, 1])
    assert exact_dedup.grow_directory(loads, 4).tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    assert exact_dedup.grow_directory(np.zeros(8, dtype=int), 4).tolist() == [0] * 8


def test_anchor_links_find_every_close_pair():
    draw = np.random.default_rng(3)
    marks = draw.integers(0, 2**64, 300, dtype=np.uint64)
    near = marks.copy()
    for _ in range(3):
        near ^= np.uint64(1) << draw.integers(0, 64, 300).astype(np.uint64)
    for a, b in zip(marks, near):
        meet = False
        for half in (0, 32):
            part = lambda m: np.array([(int(m) >> half) & 0xFFFFFFFF], dtype=np.uint64)
            homes, others = simhash.anchors(part(a))[0][0, :1], simhash.anchors(part(b))[0][0]
            meet |= bool(np.isin(homes, others).any())
        assert meet


def test_near_groups_match_brute_force(docs, empty):
    got = {r.id: r for r in simhash.near_groups(docs).collect()}
    marks = {}
    for i, text in enumerate(made_up_texts()):
        marks[i] = simhash.fingerprint(None if text is None else text.encode())
        assert int(got[i].fingerprint, 16) == marks[i]
    component = {i: i for i in marks}
    for _ in marks:
        for i in marks:
            component[i] = min(component[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3)
    assert {i: r.component_id for i, r in got.items()} == component
    assert simhash.near_groups(empty).count() == 0


def test_crowded_anchors_lose_no_link(spark):
    draw = random.Random(8)
    marks = {0, (1 << 64) - 1}
    for centre in [draw.getrandbits(64) for _ in range(4)]:
        for _ in range(150):
            mark = centre
            for bit in draw.sample(range(64), draw.randrange(7)):
                mark ^= 1 << bit
            marks.add(mark)
    marks, signed = sorted(marks), lambda mark: mark - (1 << 64) if mark >> 63 else mark
    table = spark.createDataFrame([(signed(mark),) for mark in marks], "fingerprint long")
    near = {a: [b for b in marks if (a ^ b).bit_count() <= 3] for a in marks}

    def groups(links):
        left, found = set(links), set()
        while left:
            group, queue = set(), [left.pop()]
            while queue:
                group.add(at := queue.pop())
                queue += [b for b in links[at] if b not in group]
            left -= group
            found.add(frozenset(group))
        return found

    for large_group in (3, 40, simhash.LARGE_GROUP):
        links = {mark: [] for mark in marks}
        for a, b in simhash.near_links(table, large_group=large_group).collect():
            a, b = a % (1 << 64), b % (1 << 64)
            assert (a ^ b).bit_count() <= 3
            links[a].append(b)
            links[b].append(a)
        assert groups(links) == groups(near)


def test_mix_meets_its_targets(spark, empty):
    rows = [(i, "w " * (5 + i % 7), f"s{i % 10 // 4}", "en" if i % 3 else None, None, "") for i in range(3000)]
    shares = spark.createDataFrame([("s0", 0.3), ("s1", 0.4), ("s2", 0.3)], "source string, share double")
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), {"source": shares}, keep_share=0.4).toPandas()
    expected = (mixed.n_tokens * mixed.probability).groupby(mixed.source).sum()
    assert (expected / expected.sum()).round(2).to_dict() == {"s0": 0.3, "s1": 0.4, "s2": 0.3}
    assert abs(mixed.kept.mean() - mixed.probability.mean()) < 0.05
    assert mixing.mix_sources(empty).count() == 0


def test_mix_meets_default_targets_on_skewed_rows(spark):
    draw = random.Random(6)
    marks = ["plain", "license", "phone:", "def "]
    rows = []
    for i in range(6000):
        source, lang = draw.choices(["a", "b", "c"], [80, 15, 5])[0], draw.choices(["en", "de"], [9, 1])[0]
        rows.append((i, draw.choices(marks, [92, 4, 3, 1])[0] + " w" * 9, source, lang, None, ""))
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert mixed.probability.max() <= 1 and (mixed.n_tokens * mixed.probability).sum() > 0.15 * mixed.n_tokens.sum()
    for margin in mixing.MARGINS:
        wanted = mixed.groupby(margin).n_tokens.sum() ** mixing.TEMPER
        kept = (mixed.n_tokens * mixed.probability).groupby(mixed[margin]).sum()
        assert (kept / kept.sum() / (wanted / wanted.sum())).to_list() == pytest.approx([1] * len(kept), abs=0.01)


def test_bpe_matches_the_library_and_decodes(docs, empty):
    import tiktoken

    ranks = byte_bpe.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    bpe = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.id: r for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()}
    for i, text in enumerate(made_up_texts()):
        assert np.frombuffer(got[i].tokens, dtype="<u4").tolist() == bpe.encode_ordinary(text or "")
        assert bytes(got[i].decoded).decode() == (text or "")
    assert byte_bpe.encode(empty, ranks).count() == 0


def test_last_stage_decodes_its_token_ids(spark, docs):
    got = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.encode_tokens(spark, docs, "").collect()}
    assert got == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(made_up_texts())}


def test_token_counts_and_files_match_the_library(docs, empty):
    from tokenizers import Tokenizer

    texts = [t or "" for t in made_up_texts()]
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    library = Tokenizer.from_str(tokenizer)
    counts = {(r.id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, tokenizer).collect()}
    assert counts == {(i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    library, start, expected = Tokenizer.from_str(tokenizer), 0, []
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], dtype="<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    read = token_files.read_token_files(token_files.write_token_files(docs, tokenizer))
    assert sorted(map(tuple, read.collect())) == expected
    assert token_files.read_token_files(token_files.write_token_files(empty, tokenizer)).count() == 0


@pytest.mark.parametrize("top", [0, 1, 49_000, 2**32 - 1])
@pytest.mark.parametrize("size", [1, 7, 1024])
def test_blocks_round_trip(top, size):
    ids = np.random.default_rng(size).integers(0, min(top, 300) + 1, size).astype(np.uint32)
    ids[size // 2] = top
    assert (token_files.unpack_block(token_files.pack_block(ids)) == ids).all()


def test_language_is_right_on_held_out_documents(spark, sf001, empty):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    guesses = language.predict(docs.where("doc_id % 4 = 0"), language.train(docs.where("doc_id % 4 <> 0")))
    joined = guesses.join(docs, guesses["id"] == docs["doc_id"]).toPandas()
    assert (joined.lang == joined.lang_pred).mean() > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {r.lang_pred for r in language.predict(odd, language.train(docs)).collect()} == {"und"}
    assert language.train(empty) is None


def test_forest_tells_secrets_from_long_words(spark, empty):
    # Invented values in the shape of credentials.
    draw = random.Random(9)
    rows, labels = [], []
    for i in range(200):
        secret = i % 2 == 0
        value = base64.b16encode(draw.randbytes(20)).decode().lower() if secret else "the" + "ingentionand" * 2 + "er" * (i % 5)
        rows.append((i, f'some words token = "{value}" more' if secret else f"some words and {value} more"))
        labels.append((i, 4 if secret else 3, 0, secret))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels[:100], "id long, position long, run long, is_secret boolean")
    got = {(r.id, r.position, r.run): r.is_secret for r in secrets.scan_secrets(docs, known).collect()}
    assert got == {(i, p, n): s for i, p, n, s in labels}
    assert secrets.scan_secrets(empty, known).count() == 0
    a, b = (base64.b16encode(draw.randbytes(20)).decode().lower() for _ in range(2))
    joined = [(900, f"see https://host.example.com/callback?token={a} now"), (901, f'{{"page":"theingentionandering","key":"{a}","secret":"{b}"}}')]
    more = docs.union(spark.createDataFrame(joined, docs.schema))
    got = {(r.id, r.position, r.run, r.candidate): r.is_secret for r in secrets.scan_secrets(more, known).where("id >= 900").collect()}
    assert got == {
        (900, 1, 0, "//host.example.com/callback"): False, (900, 1, 1, f"token={a}"): True,
        (901, 0, 0, "theingentionandering"): False, (901, 0, 1, a): True, (901, 0, 2, b): True,
    }


def test_rare_secrets_are_in_the_training_sample(spark, monkeypatch):
    # Invented values in the shape of credentials.
    draw = random.Random(3)
    value = lambda i: base64.b16encode(draw.randbytes(20)).decode().lower() if i % 100 == 0 else "the" + "ingentionand" * 2 + "er" * (i % 5)
    docs = spark.createDataFrame([(i, value(i)) for i in range(400)], "doc_id long, text string")
    known = spark.createDataFrame([(i, 0, 0, i % 100 == 0) for i in range(400)], "id long, position long, run long, is_secret boolean")
    monkeypatch.setattr(secrets, "TRAINING_FINDINGS", 10)
    assert {r.id for r in secrets.scan_secrets(docs, known).where("is_secret").collect()} == {0, 100, 200, 300}


def test_forest_leaves_look_alikes_alone(spark):
    # Invented values: credentials, and checksums, identifiers and paths that look like them.
    draw = random.Random(12)
    digits = lambda n: base64.b16encode(draw.randbytes(n)).decode().lower()
    kinds = [
        (True, lambda: f'token = "{digits(20)}"'),
        (True, lambda: f"password: {base64.b64encode(draw.randbytes(18)).decode()}"),
        (False, lambda: f"see commit {digits(20)} for"),
        (False, lambda: f"row {digits(4)}-{digits(2)}-{digits(2)}-{digits(6)} of"),
        (False, lambda: "open /usr/share/" + "/".join(draw.choices(["stone", "river", "paper", "garden"], k=3)) + ".txt now"),
        (False, lambda: "the " + "".join(draw.choices(["stone", "river", "paper", "garden"], k=4)) + " and"),
    ]
    rows = [(i, "stone river paper garden " + kinds[i % 6][1]() + " stone river") for i in range(600)]
    rows += [(None, None), (601, ""), (602, "stone " * 100_000)]
    docs = spark.createDataFrame([(*r, "clash", 1.0) for r in rows], "doc_id long, text string, candidate string, covered double")
    found = secrets.find_candidates(docs)
    truth = {i: kinds[i % 6][0] for i in range(600)}
    known = spark.createDataFrame(
        [(r.id, r.position, r.run, truth[r.id]) for r in found.collect() if r.id < 300], "id long, position long, run long, is_secret boolean"
    )
    judged = [(truth[r.id], r.is_secret) for r in secrets.judge(found, known).where("id >= 300").collect()]
    hits = sum(a and b for a, b in judged)
    assert len(judged) >= 300 and hits / sum(a for a, _ in judged) > 0.95 and hits / sum(b for _, b in judged) > 0.95


def test_one_row_of_each_group_stays_even_without_ids_of_their_own(spark, empty):
    prose = " ".join(f"word{i}" for i in range(80))
    rows = [(1, prose), (1, prose), (None, prose), (None, "alone " * 9), (None, "alone  " * 9), (2, "single"), (2, "another one"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_exact_copy(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(" ".join((r.text or "").split()) for r in kept.collect()) == Counter({prose, "alone " * 8 + "alone", "single", "another one", ""})
    near = spark.createDataFrame([(5, prose), (5, prose + " end"), (6, "something else")], docs.schema)
    assert [r.text == "something else" for r in corpus_pipeline.keep_one_near_copy(spark, near, "").collect()].count(False) == 1
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0
