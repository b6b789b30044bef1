"""Secret scan with a random forest that removes false positives.

Strings that may be secrets are found by shape, or because they are assigned to a name such as ``password``. This also
finds addresses, card numbers, identifiers and words. A random
forest trained on labelled findings then tells them apart by length, changes between kinds of characters, the share of
dictionary words in them, the path of the document and the words around them. All steps are built-in Spark functions
and Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameform.session import checkpoint

#: A name that holds a secret, up to the value: ``db_password =``, ``"api_key":``, ``token_id =>``.
ASSIGNED = r"(?i:passw(?:or)?d|passphrase|passcode|pwd|secret|token|credential|key)[A-Za-z0-9_.-]{0,20}[\"'\]]{0,2}[ \t]{0,8}(?:=>|:=|[=:])[ \t]{0,8}"
#: Values of such names, whatever their length and characters: up to the closing quote, or to white space without the
#: punctuation before it. The first two conditions only spare most places the search for a name.
VALUE = (
    r"(?<=[=:>\"' \t])(?<=[=:>][ \t]{0,8}[\"']?)(?:"
    rf"(?<={ASSIGNED}\")[^\"\r\n]+|(?<={ASSIGNED}')[^'\r\n]+|(?<={ASSIGNED})[^\s\"'=:>](?:\S*[^\s\"',;)}}\]])?)"
)
#: Runs of 12 or more key characters with a digit or with both small and capital letters among them.
RUN = (
    r"(?<![A-Za-z0-9+/_.@-])(?=[A-Za-z0-9+/_.@-]{12})(?:(?=[A-Za-z+/_.@-]*+[0-9])|(?=[A-Z+/_.@-]*+[a-z])(?=[a-z+/_.@-]*+[A-Z]))"
    r"[A-Za-z0-9+/_.@-]+"
)
CANDIDATE = f"{VALUE}|{RUN}"
#: Characters before and after a candidate in which neighbouring words are looked for.
AROUND = 60
#: Dictionary words have this many letters at least and stand in so many documents.
MIN_LETTERS, MIN_DOCUMENTS = 4, 5
NUMBERS = ["length", "digit_letter", "letter_digit", "case_changes", "marks", "digits", "coverage"]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every string of a whole text that has the shape or the place of a secret, with its path and surroundings.

    Returns ``doc_id``, ``path``, ``place`` (the candidate's number within its text, from 0), ``candidate``, ``before``
    and ``after``. Null and empty texts have none.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    rows = rows.withColumn("found", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)))
    gaps = F.split("text", CANDIDATE, -1)
    near = F.transform(gaps, lambda x: F.struct(F.right(x, F.lit(AROUND)).alias("before"), F.left(x, F.lit(AROUND)).alias("after")))
    rows = rows.where(F.size("found") > 0).select("doc_id", "path", "found", near.alias("near"))
    rows = rows.select("doc_id", "path", "near", F.posexplode("found").alias("place", "candidate"))
    return rows.select(
        "doc_id", "path", "place", "candidate",
        F.col("near")[F.col("place")]["before"].alias("before"), F.col("near")[F.col("place") + 1]["after"].alias("after"),
    )


def dictionary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Lower-case words of letters that stand in several documents, as ``word``."""
    words = F.array_distinct(F.split(F.lower(text_col), r"[^\p{L}]+"))
    words = F.filter(words, lambda w: F.length(w) >= MIN_LETTERS)
    return docs.select(F.explode(words).alias("word")).groupBy("word").count().where(F.col("count") >= MIN_DOCUMENTS).select("word")


def features(found: DataFrame, words: DataFrame) -> DataFrame:
    """Numbers and neighbouring words of each candidate."""
    c = F.col("candidate")
    count = lambda pattern: F.regexp_count(c, F.lit(pattern)).cast("double")
    parts = found.select("candidate").distinct().select("candidate", F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit(rf"\p{{L}}{{{MIN_LETTERS},}}"), F.lit(0))).alias("word"))
    covered = parts.join(words, "word").groupBy("candidate").agg((F.sum(F.length("word")) / F.length("candidate")).alias("coverage"))
    near = lambda text: F.filter(F.split(F.lower(text), r"[^\p{L}=]+"), lambda w: w != "")
    return found.join(covered, "candidate", "left").na.fill({"coverage": 0.0}).withColumns({
        "length": F.length(c).cast("double"),
        "digit_letter": count("[0-9](?=[A-Za-z])"),
        "letter_digit": count("[A-Za-z](?=[0-9])"),
        "case_changes": count("[a-z](?=[A-Z])"),
        "marks": count("[^A-Za-z0-9]"),
        "digits": count("[0-9]"),
        # The last words before and the first word after; a word cut by the window's edge is the furthest.
        "neighbours": F.concat(F.slice(F.reverse(near("before")), 1, 2), F.transform(F.slice(near("after"), 1, 1), lambda w: F.concat(F.lit(">"), w))),
        "path_parts": F.filter(F.split(F.coalesce("path", F.lit("")), "[/.]"), lambda w: w != ""),
    })


def scan(docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source", trees: int = 30, seed: int = 5) -> DataFrame:
    """Candidates in ``docs`` with the probability that each is a secret.

    ``findings`` are labelled ones: ``doc_id``, ``candidate``, ``is_secret`` (boolean); those with a null are ignored,
    and of contradicting labels true counts. Returns one row per candidate: ``doc_id``, ``path``, ``place``,
    ``candidate``, ``probability`` and ``is_secret`` (at least one half). Without labels of both kinds nothing can be
    told apart: probabilities are null and every candidate counts as a secret.
    """
    found = checkpoint(candidates(docs, id_col, text_col, path_col))
    rows = checkpoint(features(found, dictionary(docs, text_col)))
    labels = findings.dropna(subset=["doc_id", "candidate", "is_secret"]).groupBy("doc_id", "candidate").agg(F.max("is_secret").cast("double").alias("label"))
    training = checkpoint(rows.join(labels, ["doc_id", "candidate"]))
    names = ["doc_id", "path", "place", "candidate"]
    if training.select("label").distinct().count() < 2:
        return rows.select(*names, F.lit(None).cast("double").alias("probability"), F.lit(True).alias("is_secret"))
    model = Pipeline(stages=[
        HashingTF(inputCol="neighbours", outputCol="near_features", numFeatures=512, binary=True),
        HashingTF(inputCol="path_parts", outputCol="path_features", numFeatures=64, binary=True),
        VectorAssembler(inputCols=[*NUMBERS, "near_features", "path_features"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=8, featureSubsetStrategy="0.2", subsamplingRate=0.7, seed=seed),
    ]).fit(training)
    scored = model.transform(rows).withColumn("p", vector_to_array("probability")[1])
    return scored.select(*names, F.col("p").alias("probability"), (F.col("p") >= 0.5).alias("is_secret"))
