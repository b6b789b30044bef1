"""Quality classifier by co-training on a text view and a metadata view.

One logistic model sees what a text is made of, the other only the document's metadata. Over some rounds each model
labels the documents it is sure of, and the other one learns from those as well. Rows that neither saw in training
then calibrate both views and fit their combination, so a view that says little gets little weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.llm.tables import read_table
from gameform.llm.words import NOT_SPACE, text_words
from gameform.session import checkpoint

ROUNDS = 2
#: A view hands on labels of which it is at least this sure.
CONFIDENT = 0.98
#: One labelled row in so many is held back for calibration.
HELD_BACK = 5
METADATA = ["lang", "source", "chars"]
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]


def text_view(texts: pa.Array) -> Iterator[np.ndarray]:
    """Features of whole texts: rates of each ASCII mark and of character kinds, word lengths, repetition and size."""
    for words in text_words(texts, NOT_SPACE, lower=False):
        n = len(words.first) - 1
        ends = np.append(words.starts, len(words.data))[words.first]
        ends[0], ends[-1] = 0, len(words.data)
        counts = np.bincount(np.repeat(np.arange(n), np.diff(ends)) * 256 + words.data, minlength=256 * n).reshape(n, 256)
        size = np.maximum(counts.sum(1), 1)[:, None]
        kinds = np.stack([counts[:, a:b].sum(1) for a, b in ((48, 58), (65, 91), (97, 123), (128, 256), (10, 11))], 1)
        number = np.maximum(np.diff(words.first), 1)
        of = np.repeat(np.arange(n), np.diff(words.first))
        distinct = np.bincount(np.unique(np.stack([of.astype(np.uint64), words.hashes]), axis=1)[0].astype(int), minlength=n) if len(of) else np.zeros(n)
        letters = np.bincount(of, words.ends - words.starts, minlength=n) / number
        yield np.column_stack(
            [np.log1p(1000 * counts[:, _MARKS] / size), kinds / size, letters, distinct / number, np.log1p(number)]
        )


def _views(docs: DataFrame) -> DataFrame:
    """Both views of every row: ``text_features`` and ``metadata_features``."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for features in text_view(batch.column(batch.num_columns - 1)):
                part = batch.slice(start, len(features))
                start += len(features)
                bounds = pa.array(np.arange(len(features) + 1) * features.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.ListArray.from_arrays(bounds, pa.array(features.ravel()))], [*part.schema.names[:-1], "profile"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema.fields[:-1])
    rows = checkpoint(docs.mapInArrow(profile, f"{schema}, profile array<double>"))
    hashed = FeatureHasher(inputCols=METADATA, outputCol="metadata_features", numFeatures=1024)
    return hashed.transform(rows.withColumn("text_features", array_to_vector("profile")).drop("profile"))


def _fit(rows: DataFrame, features: str, name: str) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        featuresCol=features, labelCol="good", weightCol="weight", family="binomial", regParam=0.001, maxIter=40,
        probabilityCol=f"{name}_probability", rawPredictionCol=f"{name}_raw", predictionCol=f"{name}_class",
    )
    return estimator.fit(rows)


def _second(column: str) -> Column:
    return vector_to_array(column)[1]


def score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """Probability that each document is good, learned from ``labels`` (doc_id, quality 0 or 1).

    ``docs`` has ``lang`` and ``source`` beside the id and the text. Returns one row per input row: ``doc_id``,
    ``text_score`` and ``metadata_score`` of the single views, ``score`` and ``keep`` (a score of at least one half).
    Null texts are empty texts; null metadata is no evidence. Labels of unknown documents and null labels are ignored;
    of several labels of a document the lowest counts. Without labels of both kinds nothing can be learned: scores are
    null and all rows are kept. All labelled rows are used, in models of fixed size.
    """
    docs = docs.select(
        F.col(id_col).alias("doc_id"), "lang", "source",
        F.floor(F.log2(F.coalesce(F.length(text_col), F.lit(0)) + 1)).cast("string").alias("chars"), F.col(text_col).alias("text"),
    )
    labels = labels.where("quality is not null").groupBy(F.col("doc_id").alias("label_id")).agg(F.min("quality").cast("double").alias("good"))
    views = _views(docs)
    labelled = checkpoint(views.join(labels, F.col("doc_id") == F.col("label_id")).drop("label_id").withColumn("weight", F.lit(1.0)))
    if labelled.select("good").distinct().count() < 2:
        nothing = F.lit(None).cast("double")
        return views.select("doc_id", nothing.alias("text_score"), nothing.alias("metadata_score"), nothing.alias("score"), F.lit(True).alias("keep"))
    held_back = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_BACK)) == 0
    training, held = labelled.where(~held_back), labelled.where(held_back)
    if held.select("good").distinct().count() < 2:
        training = held = labelled
    pool = views.join(labels, F.col("doc_id") == F.col("label_id"), "left_anti")
    n_training = training.count()

    def taught(teacher: LogisticRegressionModel, name: str) -> DataFrame:
        """Training rows, and the pool's rows of which ``teacher`` is sure; these weigh as much as the former at most."""
        sure = _second(f"{name}_probability")
        found = teacher.transform(pool).withColumn("sure", sure).where((F.col("sure") >= CONFIDENT) | (F.col("sure") <= 1 - CONFIDENT))
        found = checkpoint(found.select("text_features", "metadata_features", F.round("sure").alias("good")))
        weight = min(1.0, n_training / max(1, found.count()))
        return training.select("text_features", "metadata_features", "good", "weight").union(found.withColumn("weight", F.lit(weight)))

    text_model, metadata_model = _fit(training, "text_features", "text"), _fit(training, "metadata_features", "metadata")
    for _ in range(rounds):
        from_text, from_metadata = taught(text_model, "text"), taught(metadata_model, "metadata")
        text_model, metadata_model = _fit(from_metadata, "text_features", "text"), _fit(from_text, "metadata_features", "metadata")

    # Raw scores of a clear case can be huge, which would leave the combination no scale.
    odds = lambda name: F.greatest(F.lit(-8.0), F.least(F.lit(8.0), vector_to_array(f"{name}_raw")[1]))
    both = PipelineModel([text_model, metadata_model])
    with_odds = lambda rows: VectorAssembler(inputCols=["text_odds", "metadata_odds"], outputCol="odds").transform(
        both.transform(rows).withColumns({"text_odds": odds("text"), "metadata_odds": odds("metadata")})
    )
    combined = _fit(with_odds(held), "odds", "joint")
    return combined.transform(with_odds(views)).select(
        "doc_id", _second("text_probability").alias("text_score"), _second("metadata_probability").alias("metadata_score"),
        _second("joint_probability").alias("score"), (_second("joint_probability") >= 0.5).alias("keep"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
