"""Secret scan with a random forest that removes false positives.

Candidates are all runs of at least ``MIN_LENGTH`` characters as keys and tokens
use them; an address or a line of JSON without white space is one word and may
hold many. A random forest, trained on labelled findings, then
judges each by its length, how often it changes between letters, digits and
signs, how much of it reads like the corpus's own words, whether it looks like a
path, and the words and signs beside it. Everything runs as DataFrame and Spark ML
operations.

What reads like a word is learnt from the documents: a dictionary of the letter
triples that their words use more often than chance. There are at most 26 ** 3
of them, whatever the language and however large the corpus.

Defined results for odd rows: a NULL or empty text has no candidates; repeated
rows give repeated findings; without labelled findings of both kinds every
candidate is reported with probability 0.5; an empty table gives an empty
result; other columns are never read.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroflow.llm.quality import WHITESPACE
from metroflow.llm.tables import stored

MIN_LENGTH = 16
CANDIDATE = f"[A-Za-z0-9+/_=.-]{{{MIN_LENGTH},}}"
# Labelled findings of each kind used for training, about so many and the same ones in every run.
TRAINING_FINDINGS = 20_000
TREES, DEPTH, SEED = 20, 6, 11
NEIGHBOURS = "(?i)token|secret|key|passw|auth|credential|bearer"
FEATURES = ["length", "switches", "digit_share", "covered", "is_path", "assigned", "named", "quoted"]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, position`` (word number), ``run`` (number within the word), ``candidate`` and its features but ``covered``."""
    words = docs.select(
        F.col(id_col).alias("id"), F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), f"[{WHITESPACE}]+").alias("words")
    )
    beside = lambda at: F.coalesce(F.get("words", at), F.lit(""))
    long_words = F.filter(
        F.transform(
            "words",
            lambda w, i: F.when(
                F.length(w) >= MIN_LENGTH, F.struct(i.alias("position"), w.alias("word"), beside(i - 1).alias("before"), beside(i - 2).alias("name"), beside(i + 1).alias("after"))
            ),
        ),
        lambda x: x.isNotNull(),
    )
    found = words.where(F.size("words") > 0).select("id", F.explode(long_words).alias("w")).select("id", "w.*")
    # What the whole word and its neighbours tell is settled first, so that no long word is copied to each of its runs.
    found = found.select(
        "id",
        "position",
        (F.col("before").isin("=", ":", ":=") | F.col("word").contains("=")).alias("assigned"),
        F.concat_ws(" ", "name", "before", "after").rlike(NEIGHBOURS).alias("named"),
        F.col("word").rlike("[\"'`]").alias("quoted"),
        F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0)).alias("candidate"),
        F.split("word", CANDIDATE).alias("lead"),
    )
    runs = F.posexplode(F.arrays_zip("candidate", "lead")).alias("run", "found")
    found = found.select("id", "position", "assigned", "named", "quoted", runs).where("found.candidate IS NOT NULL")
    found = found.select("*", "found.*").drop("found")
    own_name = F.concat_ws(" ", "lead", F.regexp_extract("candidate", "^[A-Za-z_.-]+=", 0))
    text, length = F.col("candidate"), F.length("candidate")
    share = lambda pattern: 1 - F.length(F.regexp_replace(text, pattern, "")) / length
    return found.select(
        "id",
        F.col("position").cast("long").alias("position"),
        F.col("run").cast("long").alias("run"),
        "candidate",
        length.cast("double").alias("length"),
        (F.regexp_count(text, F.lit("[A-Za-z](?=[^A-Za-z])|[0-9](?=[^0-9])")) / length).alias("switches"),
        share("[0-9]").alias("digit_share"),
        text.rlike("/.*/|\\.[a-z]{2,4}$").cast("double").alias("is_path"),
        (F.col("assigned") | F.col("lead").rlike("[:=][\"'`]$")).cast("double").alias("assigned"),
        (F.col("named") | own_name.rlike(NEIGHBOURS)).cast("double").alias("named"),
        F.col("quoted").cast("double").alias("quoted"),
    )


def _triples(word: str) -> Column:
    """Every three characters in a row of the column ``word``, in lower case."""
    starts = F.sequence(F.lit(1), F.char_length(word) - 2)
    return F.explode(F.transform(starts, lambda i: F.substring(F.lower(word), i, F.lit(3)))).alias("triple")


def letter_dictionary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``triple``: three letters that words of the documents use more often than letters drawn at random would."""
    letters = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit("[A-Za-z]{3,}"), F.lit(0))
    words = docs.select(F.explode(letters).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    counted = words.select("n", _triples("word")).groupBy("triple").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy())  # over at most 26 ** 3 rows
    return counted.withColumn("total", total).where(F.col("n") * 26**3 > F.col("total")).select("triple")


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store and return the candidates of all documents with all ``FEATURES``."""
    found = stored(candidates(docs, id_col, text_col), "secret_candidates")
    familiar = F.broadcast(stored(letter_dictionary(docs, text_col), "letter_dictionary").withColumn("known", F.lit(1)))
    triples = found.select("candidate").distinct().select("candidate", _triples("candidate"))
    covered = triples.join(familiar, "triple", "left").groupBy("candidate").agg((F.count("known") / F.count("*")).alias("covered"))
    return stored(found.join(covered, "candidate"), "secret_features")


def training_sample(known: DataFrame) -> DataFrame:
    """A bounded part of the labelled findings of each kind, with the ``weight`` that restores their proportions.

    However rare a kind is, at least one of its findings is drawn.
    """
    # The top 53 bits of the hash make an exact fraction between 0 and 1.
    drawn = F.shiftrightunsigned(F.xxhash64("id", "position", "run"), 11) / F.lit(float(1 << 53))
    known = known.withColumn("drawn", drawn)
    kinds = known.groupBy("label").agg(F.count("*").alias("size"), F.min("drawn").alias("least"))
    share = F.least(F.lit(1.0), TRAINING_FINDINGS / F.col("size"))
    kinds = kinds.select("label", share.alias("share"), F.greatest(share, "least").alias("limit"))
    sample = known.join(F.broadcast(kinds), "label").where("drawn <= limit")
    return sample.withColumn("weight", 1 / F.col("share")).drop("drawn", "share", "limit")


def scan_secrets(docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every candidate: ``id, position, run, candidate, probability, is_secret``.

    ``findings`` holds labelled findings: ``id, position, run, is_secret``.
    """
    return judge(find_candidates(docs, id_col, text_col), findings)


def judge(found: DataFrame, findings: DataFrame) -> DataFrame:
    """Like ``scan_secrets``, for candidates that ``find_candidates`` returned."""
    labels = findings.select("id", "position", "run", F.col("is_secret").cast("double").alias("label")).dropna()
    known = stored(training_sample(found.join(labels, ["id", "position", "run"])), "secret_findings")
    if known.select("label").distinct().count() < 2:
        judged = found.withColumn("probability", F.lit(0.5))
    else:
        forest = RandomForestClassifier(labelCol="label", weightCol="weight", numTrees=TREES, maxDepth=DEPTH, seed=SEED)
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(known)
        rows = model.transform(found)
        judged = rows.withColumn("probability", vector_to_array(rows["probability"])[1])
    return judged.select("id", "position", "run", "candidate", "probability", (F.col("probability") >= 0.5).alias("is_secret"))
