"""Mix sources to target weights by iterative proportional fitting.

Tokens are summed per cell (source, language, topic). The tokens to keep of
each cell are then raked: scaled in turn so that the sums per source, per
language and per topic meet their targets, never above what a cell holds. When a
scarce value holds less than its target asks for, less is kept of everything, so
that the targets are still met. The
share of a cell's tokens that is kept becomes the sampling probability of its
documents, and a document is drawn when a hash of its id falls below it, so a
rerun draws the same documents. Everything is DataFrame code; only the small
table of cells is iterated on.

Targets default to tempered shares: each value's share of tokens to the power
``TEMPER``, which lowers a dominant source and lifts small ones.

Defined results for odd rows: NULL is a source or language of its own; a text
without words weighs nothing and is drawn with its cell's probability; rows
that repeat an id share its draw; an empty table gives an empty result; input
columns are carried inside a struct, so their names never clash.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroflow.llm.quality import WHITESPACE
from metroflow.llm.tables import packed, stored
from metroflow.operators.lookups import checked_broadcast

MARGINS = ("source", "lang", "topic")
KEEP_SHARE = 0.7
TEMPER = 0.7
SWEEPS = 6
SAMPLE_SEED = 20_240_601

# Topics in order of precedence, each with the marks that give it away.
TOPIC_MARKS = {
    "licences": ("icense", "opyright"),
    "contacts": ("@", "hone:"),
    "code": ("token = ", "def ", "function(", "();"),
    "tables": (" | ",),
}


def topic_of(text: Column) -> Column:
    """A coarse topic from marks anywhere in the text; ``prose`` when there are none."""
    topic = F
    for name, marks in TOPIC_MARKS.items():
        topic = topic.when(reduce(Column.__or__, [text.contains(mark) for mark in marks]), name)
    return topic.otherwise("prose")


def tempered_targets(cells: DataFrame, margin: str) -> DataFrame:
    """Wanted share of tokens per value of ``margin``: its present share to the power ``TEMPER``, made to sum to one."""
    weights = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(TEMPER)).alias("weight"))
    total = weights.agg(F.sum("weight")).first()[0] or 1.0
    return weights.select(margin, (F.col("weight") / total).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep_share: float = KEEP_SHARE) -> DataFrame:
    """Add ``probability`` to ``cells`` (columns ``source, lang, topic, tokens``).

    ``targets`` holds per margin a table of its values and their wanted
    ``share`` of all kept tokens; values it lacks get nothing. ``keep_share`` is
    the most that is kept; it is less when the targets ask for more than there is.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    fitted = cells.withColumn("kept_tokens", keep_share * F.col("tokens"))
    for margin in MARGINS:
        # Wanted values without tokens cannot be met; the others share what is kept.
        present = cells.where("tokens > 0").select(F.col(margin).alias("value")).distinct()
        wanted = targets[margin].join(present, targets[margin][margin].eqNullSafe(present["value"]), "left_semi")
        whole = wanted.agg(F.sum("share")).first()[0] or 1.0
        wanted = wanted.select(F.col(margin).alias("value"), (F.col("share") / whole).alias(f"{margin}_share"))
        fitted = fitted.join(wanted, fitted[margin].eqNullSafe(wanted["value"]), "left").drop("value")
    fitted = fitted.fillna(0.0, [f"{m}_share" for m in MARGINS])
    for margin in MARGINS:
        held = F.sum("tokens").over(Window.partitionBy(margin))
        share = F.col(f"{margin}_share")
        fitted = fitted.withColumn(f"{margin}_room", F.when((share > 0) & (held > 0), held / share))
    fitted = stored(fitted, "mix_cells")
    # No value can give more than it holds, so the scarcest one bounds what is kept of all.
    room = fitted.agg(*[F.min(f"{m}_room") for m in MARGINS]).first()
    budget = min([keep_share * total, *(r for r in room if r is not None)])
    for _ in range(SWEEPS):
        for margin in MARGINS:
            same, goal = Window.partitionBy(margin), F.lit(budget) * F.col(f"{margin}_share")
            now = F.sum("kept_tokens").over(same)
            scaled = F.least(F.col("tokens"), F.col("kept_tokens") * goal / now)
            fitted = fitted.withColumn("kept_tokens", F.when(now > 0, scaled).otherwise(0.0))
            met = F.when((goal > 0) & (F.col("tokens") > 0), F.sum("kept_tokens").over(same) / goal)
            fitted = fitted.withColumn(f"{margin}_met", F.when(met > 0, met))
        fitted = stored(fitted, "mix_cells")
        # Where full cells left a goal unmet, all goals come down with it.
        met = fitted.agg(*[F.min(f"{m}_met") for m in MARGINS]).first()
        budget *= min([1.0, *(m for m in met if m is not None)])
    kept_share = budget / total if total else keep_share
    share = F.when(F.col("tokens") > 0, F.col("kept_tokens") / F.col("tokens")).otherwise(kept_share)
    return fitted.select(*MARGINS, share.alias("probability"))


def mix_sources(
    docs: DataFrame,
    targets: dict[str, DataFrame] | None = None,
    keep_share: float = KEEP_SHARE,
    text_col: str = "text",
    id_col: str = "doc_id",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Draw documents so that kept tokens meet the targets.

    Returns the struct ``doc`` (the ``carry`` columns, by default the whole
    input row), ``source, lang, topic, n_tokens``, the ``probability`` of being drawn and ``kept``. Margins without
    a table in ``targets`` get tempered shares.
    """
    field = lambda name: F.col("doc").getField(name)
    measured = stored(
        packed(docs, text_col, carry).select(
            "doc",
            field("source").alias("source"),
            field("lang").alias("lang"),
            topic_of(F.col("text")).alias("topic"),
            F.regexp_count("text", F.lit(f"[^{WHITESPACE}]+")).cast("long").alias("n_tokens"),
        ),
        "mix_documents",
    )
    cells = stored(measured.groupBy(*MARGINS).agg(F.sum("n_tokens").cast("double").alias("tokens")), "mix_cells")
    goals = {m: (targets or {}).get(m, None) or tempered_targets(cells, m) for m in MARGINS}
    rates = rake(cells, goals, keep_share).select("probability", *[F.col(m).alias(f"cell_{m}") for m in MARGINS])
    same_cell = reduce(Column.__and__, [F.col(m).eqNullSafe(F.col(f"cell_{m}")) for m in MARGINS])
    # The top 53 bits of the hash make an exact fraction between 0 and 1.
    drawn = F.shiftrightunsigned(F.xxhash64(field(id_col), F.lit(SAMPLE_SEED)), 11) / F.lit(float(1 << 53))
    return (
        measured.join(checked_broadcast(rates), same_cell, "left")
        .withColumn("kept", drawn < F.col("probability"))
        .select("doc", *MARGINS, "n_tokens", "probability", "kept")
    )
