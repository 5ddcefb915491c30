"""Spelling variants against a comparison of all pairs of words, on made-up words with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from metroflow.llm import spelling


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def brute_force(words: list[str], min_length: int) -> set[tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= min_length and c >= 2}
    near = {w: [v for v in n if one_letter_apart(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


def made_up_words() -> list[str]:
    draw = random.Random(2)
    words = []
    for _ in range(60):
        word = "".join(draw.choices("abcdeé÷", k=draw.randint(4, 9)))
        words += [word] * draw.choice([2, 3, 40, 500])
        for _ in range(6):
            at, letter = draw.randrange(len(word)), draw.choice("abcé")
            edited = draw.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
            words += [edited] * draw.choice([1, 2, 4, 45])
    chain = ["aaaaabbbbb"] * 2 + ["aaaaabbbb"] * 20 + ["aaaaabbb"] * 200 + ["aaaaabb"] * 2000
    longest = "ab" * 20_000
    return words + chain + [longest] * 2 + [longest[1:]] * 30


@pytest.mark.parametrize("min_length", [1, 5])
def test_variants_match_all_pairs(spark, min_length):
    words = made_up_words()
    rows = spark.createDataFrame([(w, "clash") for w in [*words, None, "", ""]], "word string, near string").repartition(4)
    got = {tuple(r) for r in spelling.group_variants(rows, min_length).collect()}
    expected = brute_force(words, min_length)
    assert len(expected) > 100 and got == expected
    assert ("aaaaabbbbb", "aaaaabbbb", "aaaaabb", 2) in {r[:4] for r in got}


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÀBCDEFG abcdefg1HIJKLMNO short"), (2, None), (None, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.long_words(docs, 7).collect()] == [(1, "Àbcdefg"), (1, "abcdefg"), (1, "hijklmno")]


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0
