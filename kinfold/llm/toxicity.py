"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

This is the NB-scaled linear model of Wang and Manning (2012). Both the counts and the regression run on Spark
over every labelled text. N-grams are hashed into a fixed number of features, which bounds the model's size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, crc32, log1p
from pyspark.sql.types import StructType

from kinfold.llm.batches import (
    GOLDEN_RATIO_64,
    map_batches,
    map_texts,
    run_starts,
    text_batches,
)
from kinfold.llm.corpus import read_documents, read_table, text_or_empty
from kinfold.operators.skew import join_small_side
from kinfold.session import get_cpu_bound_partitions
from kinfold.workspace import materialize

FOLDS, THRESHOLD = 5, 0.5


@dataclass(frozen=True)
class CharacterNgrams:
    """Feature extractor that hashes n-grams of `shortest` to `longest` code points into 2 ** `bits` buckets."""

    shortest: int = 3
    longest: int = 5
    bits: int = 22

    def of(self, text: str) -> np.ndarray:
        """Return the sorted, distinct feature indices of a text, after normalising case and whitespace."""
        code_points = np.frombuffer(
            f" {' '.join(text.lower().split())} ".encode("utf-32-le"), np.uint32
        )
        hashes = np.ones(len(code_points) + 1, np.uint64)
        features_by_size = []
        for size in range(1, self.longest + 1):
            hashes = (hashes[:-1] + code_points[size - 1 :]) * GOLDEN_RATIO_64
            if size >= self.shortest:
                features_by_size.append(
                    (hashes >> np.uint64(64 - self.bits)).astype(np.int32)
                )
        features = np.sort(np.concatenate(features_by_size))
        return features[run_starts(features)]


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: the `features` with non-zero `weights`, which are pre-scaled by the log-count ratios."""

    ngrams: CharacterNgrams
    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that a non-null text is toxic. Empty text is scored from the intercept alone."""

        def predict_probabilities(texts: pa.Array) -> np.ndarray:
            weights = np.zeros(1 << self.ngrams.bits, np.float32)
            weights[self.features] = self.weights
            margins = np.array(
                [
                    weights[self.ngrams.of(doc)].sum(dtype=float)
                    for doc in texts.to_pylist()
                ]
            )
            return np.exp(-np.logaddexp(0, -margins - self.intercept))

        return map_texts(predict_probabilities, "double", text)


def _count_features(
    batches: Iterator[pa.RecordBatch], ngrams: CharacterNgrams
) -> Iterator[tuple]:
    counts = np.zeros((2, 1 << ngrams.bits), np.int32)
    for batch in text_batches(batches):
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            counts[label][ngrams.of(text)] += 1
    seen_features = np.flatnonzero(counts.any(axis=0))
    yield seen_features, counts[0][seen_features], counts[1][seen_features]


def _log_count_ratios(
    examples: DataFrame, ngrams: CharacterNgrams, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top `max_features` by chi-squared score and return their sorted indices and log-count ratios."""
    partials = map_batches(
        examples,
        partial(_count_features, ngrams=ngrams),
        "feature long, clean int, toxic int",
    )
    counts = materialize(
        partials.groupBy("feature").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    clean_total, toxic_total = (
        (total or 0) + 1 for total in counts.agg(F.sum("clean"), F.sum("toxic")).first()
    )
    # Smooth each class in proportion to its size, so rare features are not biased towards either class.
    prior = toxic_total / (clean_total + toxic_total)
    ratio = log1p(col("toxic") / prior) - log1p(col("clean") / (1 - prior))
    chi2_score = F.pow(col("toxic") * (1 - prior) - col("clean") * prior, 2) / (
        col("toxic") + col("clean")
    )
    selected = (
        counts.orderBy(chi2_score.desc(), "feature")
        .limit(max_features)
        .select("feature", ratio.alias("ratio"))
    )
    table = selected.toArrow().sort_by("feature")
    return table["feature"].to_numpy(), table["ratio"].to_numpy()


def _vectorize(
    batches: Iterator[pa.RecordBatch],
    ngrams: CharacterNgrams,
    features: np.ndarray,
    ratios: np.ndarray,
) -> Iterator[tuple]:
    """Encode each text as a sparse vector of log-count ratios for the selected features it contains."""
    feature_to_index = np.full(1 << ngrams.bits, -1, np.int32)
    feature_to_index[features] = np.arange(len(features))
    for batch in text_batches(batches):
        text_indices = (
            feature_to_index[ngrams.of(text)] for text in batch["text"].to_pylist()
        )
        active_indices = (indices[indices >= 0] for indices in text_indices)
        yield [
            (0, len(features), indices, ratios[indices]) for indices in active_indices
        ], batch["label"]


def train_toxicity_model(
    examples: DataFrame,
    ngrams: CharacterNgrams = CharacterNgrams(),
    max_features: int = 8192,
    penalty: float = 0.02,
    max_iterations: int = 50,
) -> ToxicityModel:
    """Train the classifier on the `text` and `label` columns, where 1 is toxic and 0 is clean.

    Rows with a null or any other label are ignored, and examples are deduplicated by text and label.
    The elastic net regularisation strength is `penalty` divided by the square root of the number of examples.
    If either class is missing, every text is scored with the smoothed toxic rate (0.25 with no examples at all).
    """
    labelled = examples.filter(col("label").isin(0, 1)).select(
        text_or_empty().alias("text"), col("label").cast("int")
    )
    examples = materialize(labelled.distinct())
    total, n_toxic = examples.agg(count("*"), count_if(col("label") == 1)).first()
    features, ratios = _log_count_ratios(examples, ngrams, max_features)
    if n_toxic in (0, total) or not len(features):
        return ToxicityModel(
            ngrams,
            features[:0],
            ratios[:0],
            float(np.log((n_toxic + 0.5) / (total - n_toxic + 1.5))),
        )

    schema = StructType().add("features", VectorUDT()).add("label", "integer")
    vectorize = partial(_vectorize, ngrams=ngrams, features=features, ratios=ratios)
    vectors = materialize(map_batches(examples, vectorize, schema))
    # Standardising the features would undo their scaling.
    regression = LogisticRegression(
        standardization=False,
        regParam=penalty / total**0.5,
        elasticNetParam=0.5,
        maxIter=max_iterations,
    )
    model = regression.fit(
        vectors.coalesce(get_cpu_bound_partitions(examples.sparkSession))
    )
    weights = model.coefficients.toArray() * ratios
    return ToxicityModel(
        ngrams, features[weights != 0], weights[weights != 0], model.intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, based only on each row's text. Null text is treated as empty."""
    return docs.withColumn("score", model.score(text_or_empty()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(model.score(text_or_empty()) < threshold)


def held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set used to evaluate the model."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the classifier on a corpus directory's `labels` table, excluding the holdout set."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", col("toxic").alias("label"))
    )
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return train_toxicity_model(join_small_side(texts, labels, ["doc_id"]))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    scored = score_toxicity(
        read_documents(spark, data_dir), corpus_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
