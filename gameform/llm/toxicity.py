"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after another. Each classifier sees the text's words and the probabilities of the
categories before it. In training these probabilities come from models that did not see the row (out of fold), so
later links learn from predictions as uncertain as those they will meet.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameform.session import checkpoint

FOLDS = 3
#: Labelled documents that the chain learns from, at most; drawn by a hash of their ids.
LABELLED = 20_000
#: Words that the classifiers look at, at most.
VOCABULARY = 2000
#: A word is looked at if it tells a category's documents from others with this chi-squared value and in so many documents.
MIN_CHI_SQUARED = 40.0
MIN_DOCUMENTS = 4


#: Letters of a word's beginning that count as a feature of their own, for inflected and compound words.
STEM = 4


def words_of(text: Column) -> Column:
    """Distinct lower-case words of a whole text."""
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))


def features_of(text: Column) -> Column:
    """Distinct words of a whole text and their beginnings, the latter marked with a star."""
    words = words_of(text)
    return F.concat(words, F.array_distinct(F.transform(words, lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*")))))


def telling_words(rows: DataFrame, categories: list[str]) -> list[str]:
    """Words whose presence goes with a category, by the chi-squared value of their two-by-two table; strongest first."""
    totals = rows.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    counts = rows.select(F.explode("words").alias("word"), *categories).groupBy("word").agg(
        F.count("*").alias("seen"), *[F.sum(c).alias(c) for c in categories]
    )
    n = totals.n

    def chi_squared(c: str) -> Column:
        with_word, of_category = F.col("seen"), float(totals[c] or 0)
        spread = with_word * (n - with_word) * of_category * (n - of_category)
        return F.when(spread > 0, n * F.pow(F.col(c) * n - with_word * of_category, 2) / spread).otherwise(0.0)

    strength = F.greatest(*[chi_squared(c) for c in categories], F.lit(0.0))
    found = counts.where((F.col("seen") >= MIN_DOCUMENTS) & ~F.col("word").isin("", "*")).withColumn("strength", strength)
    found = found.where(F.col("strength") >= MIN_CHI_SQUARED).orderBy(F.desc("strength"), "word").limit(VOCABULARY)
    return [r.word for r in found.select("word").collect()]


def _fit(rows: DataFrame, features: str, category: str) -> LogisticRegressionModel:
    return LogisticRegression(
        featuresCol=features, labelCol=category, regParam=0.002, maxIter=40, family="binomial",
        probabilityCol=f"{category}_probability", rawPredictionCol=f"{category}_raw", predictionCol=f"{category}_class",
    ).fit(rows)


def _apply(model: LogisticRegressionModel, rows: DataFrame, category: str) -> DataFrame:
    out = model.transform(rows).withColumn(category + "_score", vector_to_array(f"{category}_probability")[1])
    return out.drop(f"{category}_probability", f"{category}_raw", f"{category}_class")


def score(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability of each category for every document.

    ``labels`` has ``doc_id`` and a 0/1 column per category; the chain follows the order of ``categories``. Returns one
    row per input row: ``doc_id`` and ``<category>_score``. Null texts are empty. Rows with a null label are not
    learned from; a category of which the labels hold only one kind gets that kind's value as score, and null if there is
    no label. At most ``LABELLED`` labelled rows are learned from; all rows are scored. Only words, model weights and counts
    reach the driver, all of fixed size.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), features_of(F.col(text_col)).alias("words"))
    known = labels.dropna(subset=["doc_id", *categories]).groupBy(F.col("doc_id").alias("label_id")).agg(
        *[F.max(c).cast("double").alias(c) for c in categories]
    )
    known = F.broadcast(known.orderBy(F.xxhash64("label_id"), "label_id").limit(LABELLED))
    training = checkpoint(texts.join(known, F.col("doc_id") == F.col("label_id")).withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS))).drop("label_id"))
    vocabulary = telling_words(training, categories) or [" "]
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="features")
    vectors.setBinary(True)
    training = checkpoint(vectors.transform(training).drop("words"))
    scored = vectors.transform(texts).drop("words")

    for i, category in enumerate(categories):
        kinds = [r[0] for r in training.select(category).distinct().collect()]
        if len(kinds) < 2:
            constant = F.lit(kinds[0] if kinds else None).cast("double")
            training, scored = (x.withColumn(f"{category}_score", constant) for x in (training, scored))
            continue
        seen = [f"{c}_score" for c in categories[:i]]
        link = VectorAssembler(inputCols=["features", *seen], outputCol="link_features", handleInvalid="keep")
        model = _fit(link.transform(training), "link_features", category)
        scored = _apply(model, link.transform(scored), category).drop("link_features")
        if i + 1 < len(categories):
            parts = []
            for fold in range(FOLDS):
                others, own = (link.transform(training.where(x)) for x in (F.col("fold") != fold, F.col("fold") == fold))
                held_out = _fit(others, "link_features", category) if others.select(category).distinct().count() == 2 else model
                parts.append(_apply(held_out, own, category).drop("link_features"))
            training = parts[0]
            for part in parts[1:]:
                training = training.union(part)
            training = checkpoint(training)
    return scored.select("doc_id", *[f"{c}_score" for c in categories])
