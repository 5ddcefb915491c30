"""Language identification by error-correcting output codes.

Every language gets a codeword; each of its bits is predicted by a binary
classifier over hashed byte trigrams (log-odds of the trigram in languages with
that bit set against the others, learned from counts over all training rows).
Decoding weighs each bit's logistic loss by how well that bit separates the
languages and takes the nearest codeword; a close runner-up marks the result
as ambiguous.

Defined results for odd rows: a NULL text or one without a letter is ``und``
with score 0, and so is every text when there was nothing to learn from; NULL
languages are not learned; repeated rows get equal results; an empty table
gives an empty result; other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
# How sharply a bit's mean log-odds counts.
SHARPNESS = 8.0
AMBIGUOUS_BELOW = 0.6
# Up to this many languages, all distinct ways to split them in two make the code.
FULL_CODE_LANGUAGES = 7

# Everything in ASCII but letters becomes a space.
LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)


def trigrams(text: bytes) -> np.ndarray:
    """Bucket of every byte trigram of lower-case text that has a letter."""
    data = LETTERS[np.frombuffer(b" " + text + b" ", dtype=np.uint8)].astype(np.uint32)
    joined = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    return (joined[joined != 0x202020] * np.uint32(2654435761)) >> np.uint32(32 - 14)


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language."""
    if languages <= FULL_CODE_LANGUAGES:
        splits = [s for n in range(1, languages) for s in combinations(range(languages), n) if 0 in s]
        return np.array([[1.0 if i in s else -1.0 for s in splits] for i in range(languages)]).reshape(languages, -1)
    draws = np.random.default_rng(7)
    length = int(np.ceil(12 * np.log2(languages)))
    codes = (np.sign(draws.standard_normal((languages, length))) for _ in range(20))
    return max(codes, key=lambda c: -np.max(c @ c.T - 2 * length * np.eye(languages)))


class Model:
    """Languages, their codewords, the bit classifiers and the bits' weights."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.codes = languages, codewords(len(languages))
        shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        chosen = self.codes > 0
        mean = lambda picked: (picked.T @ shares) / np.maximum(picked.sum(axis=0), 1)[:, None]
        self.log_odds = np.log(mean(chosen) / mean(~chosen)).T.astype(np.float32)
        apart = ((shares @ self.log_odds) * self.codes).min(axis=0) if self.codes.shape[1] else np.zeros(0)
        self.weights = np.maximum(apart, 1e-3) / max(apart.mean(), 1e-3) if len(apart) else apart

    def predict(self, text: bytes) -> tuple[str, float]:
        margins = SHARPNESS * self.log_odds[trigrams(text)].mean(axis=0)
        losses = (np.log1p(np.exp(-self.codes * margins)) * self.weights).sum(axis=1)
        odds = np.exp(losses.min() - losses)
        return self.languages[int(losses.argmin())], float(1 / odds.sum())


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> Model | None:
    """Learn from all rows with a text and a language; at most ``BUCKETS`` sums per language reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                found = np.bincount(trigrams(text.as_py()), minlength=BUCKETS)
                sums[lang] = sums.get(lang, 0) + found
            for lang, found in sums.items():
                at = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(found[at])], ["lang", "bucket", "n"])

    rows = docs.select(F.col(lang_col).alias("lang"), F.lower(text_col).cast("binary").alias("text")).dropna()
    sums = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    if sums.empty:
        return None
    languages = sorted(sums["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, sums["lang"]), sums["bucket"]] = sums["n"]
    return Model(languages, counts)


def predict(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, lang_pred, score, ambiguous`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            found = [("und", 0.0) if t is None or known is None else known.predict(t) for t in (x.as_py() for x in batch["text"])]
            langs, scores = zip(*found) if found else ((), ())
            unsure = [score < AMBIGUOUS_BELOW for score in scores]
            columns = [batch["id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(unsure, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score", "ambiguous"])

    text = F.when(F.col(text_col).rlike("\\p{L}"), F.lower(text_col).cast("binary"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    return rows.mapInArrow(label, "id long, lang_pred string, score double, ambiguous boolean")
