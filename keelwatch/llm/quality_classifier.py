"""Document quality scoring with a kernel model over text statistics.

1. Each text is reduced to 12 word, line and character statistics, standardised over the corpus.
2. These are mapped to random Fourier features (Rahimi and Recht 2007), whose inner products approximate a Gaussian
   kernel.
3. Each partition accumulates the normal equations of its labelled rows. Spark sums them, and the ridge regression is
   solved in closed form. The size of the system depends only on the number of features, so all labelled rows are used.
4. Isotonic regression calibrates ridge scores to probabilities. It is fitted on exact leave-one-out scores, which are
   out-of-sample without reserving labels for a holdout set.

Edge cases: null text is scored as empty text. Labels other than 0 and 1 are ignored, and conflicting labels for a
document are averaged. Duplicate rows get equal scores. With no labels every score is 0.5, and with labels of a single
class every score is that class. Long texts are not truncated, empty input gives an empty result, and extra columns are
ignored.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.randomness import DEFAULT_SEED
from keelwatch.llm.tables import materialize
from keelwatch.llm.texts import apply_text_kernel

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "distinct_word_share",
    "top_word_share",
    "repeated_pair_share",
    "repeated_line_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "punctuation_share",
    "ended_line_share",
)
N_FEATURES = 384
RIDGE = 0.1

_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&|<>=+@^_~\\{}[]",
    b".,;:!?",
)
_LINE_ENDS = (b".", b"!", b"?", b'"')
# Scores are binned at this step, which bounds the size of the calibration input regardless of the number of labels.
_SCORE_STEP, _SCORE_RANGE = 2.0**-10, (-1.0, 2.0)


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """A fitted model: a random feature map, ridge weights for the mean-centred labels, and a calibration curve."""

    center: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    mean_label: float
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls,
        document_stats: DataFrame,
        labels: DataFrame,
        *,
        n_features: int = N_FEATURES,
        ridge: float = RIDGE,
        bandwidth: float = math.sqrt(len(STATISTICS)),
        seed: int = DEFAULT_SEED,
    ) -> "QualityClassifier":
        """Fit a classifier on the output of :func:`describe` and ``labels`` (doc_id, quality).

        The kernel is exp(-d ** 2 / (2 * bandwidth ** 2)) for a distance d between standardised statistics.
        """
        if min(n_features, ridge, bandwidth) <= 0:
            raise ValueError(
                "The number of features, the ridge and the bandwidth must be positive"
            )
        mean, std = _compute_mean_std(document_stats)
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(STATISTICS), n_features)) / (
            bandwidth * std[:, None]
        )
        phases = rng.uniform(0, 2 * math.pi, n_features)
        model = cls(
            mean,
            frequencies,
            phases,
            0.5,
            np.zeros(n_features),
            (np.zeros(1), np.full(1, 0.5)),
        )

        doc_labels = (
            labels.where(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
        )
        examples = materialize(
            document_stats.join(doc_labels, "doc_id").select("statistics", "label"),
            "quality-examples",
        )
        products = model._summed_products(examples)
        if products is None:
            return model
        gram = products[:-2, :-2]
        feature_sums = products[:-2, -2]
        feature_label_sums = products[:-2, -1]
        mean_label = products[-2, -1] / products[-2, -2]
        gram_inverse = np.linalg.inv(gram + ridge * np.eye(n_features))
        model = replace(
            model,
            mean_label=mean_label,
            weights=gram_inverse @ (feature_label_sums - mean_label * feature_sums),
        )
        return replace(model, curve=model._calibration_curve(examples, gram_inverse))

    def score(self, document_stats: DataFrame) -> DataFrame:
        """Return doc_id, ``ridge_score`` and ``score`` (the probability of label 1) for each document."""

        @F.arrow_udf("struct<ridge_score: double, score: double>")
        def predict_scores(statistics: pa.Array) -> pa.Array:
            ridge_score = self._ridge_scores(
                self.features(_to_feature_matrix(statistics))
            )
            score = np.interp(ridge_score, *self.curve).clip(0, 1)
            return pa.StructArray.from_arrays(
                [ridge_score, score], ["ridge_score", "score"]
            )

        return document_stats.select(
            "doc_id", predict_scores("statistics").alias("scores")
        ).select("doc_id", "scores.*")

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Map each row of statistics to its random Fourier features."""
        return math.sqrt(2 / len(self.phases)) * np.cos(
            (statistics - self.center) @ self.frequencies + self.phases
        )

    def _ridge_scores(self, features: np.ndarray) -> np.ndarray:
        return self.mean_label + features @ self.weights

    def _summed_products(self, examples: DataFrame) -> np.ndarray | None:
        """Return the sum of outer products v v' for v = (features, 1, label), or ``None`` if there are no examples."""
        size = len(self.phases) + 2

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            products = np.zeros((size, size))
            for batch in batches:
                features = self.features(_to_feature_matrix(batch["statistics"]))
                rows = np.column_stack([features, np.ones(len(batch)), batch["label"]])
                products += rows.T @ rows
            if products.any():
                upper = products[np.triu_indices(size)]
                yield pa.record_batch(
                    [np.arange(len(upper), dtype=np.int32), upper],
                    names=["cell", "value"],
                )

        partial_sums = examples.mapInArrow(sum_partition, "cell int, value double")
        totals = (
            partial_sums.groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("cell")
        )
        if not len(totals):
            return None
        products = np.zeros((size, size))
        products[np.triu_indices(size)] = totals["value"].to_numpy()
        return products + np.triu(products, 1).T

    def _calibration_curve(
        self, examples: DataFrame, gram_inverse: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit an isotonic regression of labels on leave-one-out scores and return its boundaries and predictions."""

        @F.arrow_udf("double")
        def score_leave_one_out(statistics: pa.Array, label: pa.Array) -> pa.Array:
            features = self.features(_to_feature_matrix(statistics))
            leverage = ((features @ gram_inverse) * features).sum(axis=1)
            score = (self._ridge_scores(features) - leverage * label.to_numpy()) / (
                1 - leverage
            )
            return pa.array(
                np.rint(score.clip(*_SCORE_RANGE) / _SCORE_STEP) * _SCORE_STEP
            )

        scored = examples.select(
            score_leave_one_out("statistics", "label").alias("score"), "label"
        )
        binned = scored.groupBy("score").agg(
            F.avg("label").alias("label"), F.count("*").alias("rows")
        )
        calibrator = IsotonicRegression(featuresCol="score", weightCol="rows").fit(
            binned.coalesce(1)
        )
        return calibrator.boundaries.toArray(), calibrator.predictions.toArray()


def describe(documents: DataFrame) -> DataFrame:
    """Return doc_id and ``statistics`` for ``documents`` (doc_id, text), materialized so texts are read only once."""
    statistics = apply_text_kernel(
        lambda texts: [text_statistics(text) for text in texts], "array<double>", "text"
    )
    return materialize(
        documents.select("doc_id", statistics.alias("statistics")), "text-statistics"
    )


def text_statistics(text: bytes) -> list[float]:
    """Compute :data:`STATISTICS` for a UTF-8 text. Lengths are in bytes, and the character classes are ASCII."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    word_counts = Counter(words)
    word_bytes = sum(map(len, words))
    return [
        math.log1p(len(words)),
        math.log(word_bytes / len(words)),
        math.log(len(words) / len(lines)),
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        (len(words) - 1 - len(set(zip(words, words[1:])))) / len(words),
        1 - len(set(lines)) / len(lines),
        *(
            (len(text) - len(text.translate(None, char_class))) / word_bytes
            for char_class in _CHARACTER_CLASSES
        ),
        sum(line.endswith(_LINE_ENDS) for line in lines) / len(lines),
    ]


def _compute_mean_std(document_stats: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and standard deviation of each statistic. Constant statistics get a standard deviation of 1."""
    columns = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    moments = (
        F.array(*(F.zeroifnull(agg_fn(column)) for column in columns))
        for agg_fn in (F.avg, F.stddev_pop)
    )
    mean, std = map(np.array, document_stats.agg(*moments).first())
    return mean, np.where(std > 1e-9, std, 1.0)


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return pc.list_flatten(statistics).to_numpy().reshape(-1, len(STATISTICS))
