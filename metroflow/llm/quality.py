"""Quality rules as weak supervision.

Instead of dropping a document as soon as one rule fails, every rule votes
"good" or "bad" or abstains. Expectation-maximisation over the vote patterns of
all documents estimates how often each rule's vote is right, without
labels, and each document gets the posterior probability of
being good. Signals, votes, estimation and posterior are column expressions and
aggregations; only one row of rule accuracies per round reaches the driver.

Words are runs of characters other than space and the ASCII controls tab to
carriage return. Defined results for odd rows: a NULL or empty text has no
words, fails the base check and is not kept; repeated rows are judged one by
one with equal results; an empty table gives an empty result; columns of the
input are carried inside a struct, so their names never clash.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroflow.llm.tables import packed, stored

WHITESPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Common function words of the supported languages.
FUNCTION_WORDS = (
    "the of and to in a is that for it with as on was are be by this from or "
    "der die das und zu den mit von ist nicht für auf ein eine im dem des sich auch "
    "le la les de des et un une que est dans pour par sur pas avec du au en "
    "el los las y del que en un una es por con para su se al lo como"
)

# A word of a 3-word window is addressed by its position in the low bits; the
# rest of the number holds the upper bits of the window's hash.
POSITION_BITS = 31

MIN_WORDS = 50
ROUNDS = 25
TOLERANCE = 1e-4
# Each rule starts as right on four documents of five; that belief weighs as
# much as this share of all documents.
PRIOR_ACCURACY = 0.8
PRIOR_WEIGHT = 0.02


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_signals(rows: DataFrame) -> DataFrame:
    """Measure each ``text``; returns the struct ``doc`` and one column per signal."""
    text = F.col("text")
    trimmed = F.btrim(text, F.lit(WHITESPACE))
    split = rows.select(
        "doc",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{WHITESPACE}]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != "").alias("lines"),
        F.length(F.translate(text, WHITESPACE, "")).alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        _count_of(text, ASCII_UPPER).alias("n_upper"),
        _count_of(text, "!").alias("n_shouts"),
    )
    window = lambda at: [F.get("words", at), F.get("words", at + 1), F.get("words", at + 2)]
    hashed = split.withColumn(
        "windows",
        F.when(
            F.size("words") >= 3,
            F.sort_array(
                F.transform(
                    F.sequence(F.lit(0), F.size("words") - 3),
                    lambda at: F.shiftleft(F.xxhash64(*window(at)), POSITION_BITS).bitwiseOR(at.cast("long")),
                )
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    # Windows next to one with the same hash bits may repeat; comparing their words decides.
    bits = lambda value: F.shiftright(value, POSITION_BITS)
    beside = lambda at: bits(F.get("windows", at))
    suspects = hashed.withColumn(
        "suspects",
        F.filter(
            "windows", lambda x, i: bits(x).eqNullSafe(beside(i - 1)) | bits(x).eqNullSafe(beside(i + 1))
        ),
    )
    at_of = lambda value: value.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")
    spelled = suspects.withColumn(
        "spelled",
        F.sort_array(
            F.transform("suspects", lambda x: F.struct(F.concat_ws(" ", *window(at_of(x))).alias("text"), at_of(x).alias("at")))
        ),
    )
    same = lambda x, at: x["text"].eqNullSafe(F.get("spelled", at)["text"])
    repeated = F.filter("spelled", lambda x, i: same(x, i - 1) | same(x, i + 1))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))
    common = F.array(*[F.lit(w) for w in dict.fromkeys(FUNCTION_WORDS.split())])
    return spelled.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("suspects") > 0, F.size(covered)).otherwise(0).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.col("n_upper").cast("long").alias("n_upper"),
        F.col("n_shouts").cast("long").alias("n_shouts"),
        F.size(F.array_intersect("words", common)).cast("long").alias("n_function_words"),
    )


def _vote(good: Column | None, bad: Column) -> Column:
    vote = F.when(bad, F.lit(0))
    return (vote if good is None else vote.when(good, F.lit(1))).cast("tinyint")


def rule_votes() -> dict[str, Column]:
    """The rules: 1 votes good, 0 votes bad, NULL abstains.

    A rule that looks for one kind of damage abstains when it finds none: a text
    without shouting may still be damaged in another way.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    share = lambda name: F.col(name) / words
    word_length = F.col("word_chars") / words
    return {
        "enough_words": _vote(None, F.col("n_words") < MIN_WORDS),
        "word_length": _vote(None, ~word_length.between(3, 10)),
        "few_symbols": _vote(share("n_symbols") <= 0.02, share("n_symbols") > 0.1),
        "few_repeated_lines": _vote(None, F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
        "few_repeated_phrases": _vote(None, share("n_repeat_words") > 0.3),
        "lower_case": _vote(None, F.col("n_upper") > 0.3 * F.col("word_chars")),
        "calm": _vote(None, share("n_shouts") > 0.2),
        "function_words": _vote(F.col("n_function_words") >= 4, F.col("n_function_words") < 2),
    }


def _posterior(accuracy: dict[str, float], good_share: float) -> Column:
    """Probability of "good" given the votes, taking rules as independent given the truth."""
    odds = F.lit(math.log(good_share / (1 - good_share)))
    for rule, right in accuracy.items():
        weight = math.log(right / (1 - right))
        odds = odds + F.when(F.col(rule) == 1, weight).when(F.col(rule) == 0, -weight).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def estimate_accuracies(votes: DataFrame, rules: list[str]) -> tuple[dict[str, float], float]:
    """Expectation-maximisation: how often each rule's vote is right, and the share of good documents.

    ``votes`` is reduced to its distinct patterns (at most 3 to the power of
    the number of rules) before the first round.
    """
    patterns = stored(votes.groupBy(*rules).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "vote_patterns")
    accuracy, good_share = dict.fromkeys(rules, PRIOR_ACCURACY), 0.5
    for _ in range(ROUNDS):
        good = F.col("n") * _posterior(accuracy, good_share)
        agreed = {r: F.when(F.col(r) == 1, F.col("good")).when(F.col(r) == 0, F.col("n") - F.col("good")) for r in rules}
        sums = patterns.select("n", *rules, good.alias("good")).agg(
            F.sum("n").alias("all"),
            F.sum("good").alias("good"),
            *[F.sum(agreed[r]).alias(f"{r}_right") for r in rules],
            *[F.sum(F.when(F.col(r).isNotNull(), F.col("n"))).alias(f"{r}_votes") for r in rules],
        ).first()
        if not sums["all"]:
            break
        belief = PRIOR_WEIGHT * sums["all"]
        new = {
            r: ((sums[f"{r}_right"] or 0) + PRIOR_ACCURACY * belief) / ((sums[f"{r}_votes"] or 0) + belief) for r in rules
        }
        moved = max(abs(new[r] - accuracy[r]) for r in rules)
        accuracy, good_share = new, min(max(sums["good"] / sums["all"], 0.01), 0.99)
        if moved < TOLERANCE:
            break
    return accuracy, good_share


def score_quality(
    docs: DataFrame, text_col: str = "text", carry: Sequence[str] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Judge every document.

    Returns the struct ``doc`` (the ``carry`` columns, by default the whole input row), the signals, each rule's vote,
    ``base_failed`` (under 50 words, or more than half of the words inside
    repeated 3-word windows), ``p_good`` and ``kept`` (base check passed and
    ``p_good`` at least ``threshold``).
    """
    votes = rule_votes()
    measured = stored(text_signals(packed(docs, text_col, carry)).select("*", *[v.alias(r) for r, v in votes.items()]), "quality_signals")
    accuracy, good_share = estimate_accuracies(measured, list(votes))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumns({"base_failed": failed, "p_good": _posterior(accuracy, good_share)}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= threshold)
    )
