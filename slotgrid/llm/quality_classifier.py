"""Quality classifier for graded ratings, using ordinal regression on hashed text features.

A weight vector maps each text to a score, and ordered thresholds divide the scores into grades:
``P(grade >= k) = sigmoid(score - threshold[k])`` (McCullagh, "Regression models for ordinal data",
1980). The model is fitted on a bounded sample of the rated rows and scores every document in full.
"""

import json
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotgrid.llm.sharing import broadcast_model
from slotgrid.llm.words import (
    TokenisedTexts,
    hash_strings,
    split_batches,
    start_offsets,
    slice_by_bytes,
)
from slotgrid.storage.scratch import materialize

FEATURE_BITS = 18

_STEM_LETTERS = 4
_SHAPE_FEATURES = 250
_MIN_RELEVANCE = 1e-3
_SCORES_SCHEMA = "expected_grade double, tail_probability double"


class _SparseFeatures(NamedTuple):
    """A row-major sparse matrix: column indices, values and the number of entries per row."""

    columns: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: TokenisedTexts) -> Self:
        """Extract word, stem and shape features for each token.

        The shape encodes word length, trailing punctuation and whether the word repeats the
        previous one. Values are square roots of relative frequencies, so scores are comparable
        across text lengths.
        """
        lowercased = pc.utf8_lower(words.vocabulary)
        stripped = pc.utf8_rtrim(lowercased, "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
        stripped_len = pc.utf8_length(stripped).to_numpy()
        full_len = pc.utf8_length(lowercased).to_numpy()
        shape = 2 * (
            np.minimum(stripped_len, 24) + 25 * np.minimum(full_len - stripped_len, 4)
        )
        stem = ~hash_strings(pc.utf8_slice_codeunits(stripped, 0, _STEM_LETTERS))
        doc_indices = words.owners
        is_repeat = (np.diff(words.ids, prepend=-1) == 0) & (
            np.diff(doc_indices, prepend=-1) == 0
        )
        hashed = (
            np.stack([hash_strings(stripped), stem])
            % (2**FEATURE_BITS - _SHAPE_FEATURES)
        ).astype(int)
        feature_ids = np.vstack(
            [_SHAPE_FEATURES + hashed[:, words.ids], shape[words.ids] + is_repeat]
        )
        keys, counts = np.unique(
            doc_indices << FEATURE_BITS | feature_ids, return_counts=True
        )
        rows = keys >> FEATURE_BITS
        columns = keys & (1 << FEATURE_BITS) - 1
        values = np.sqrt(counts / words.counts[rows]).astype(np.float32)
        return cls(
            columns.astype(np.int32),
            values,
            np.bincount(rows, minlength=len(words.counts)),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = (
            weights.astype(np.float32, copy=False).take(self.columns) * self.values
        )
        scores = np.zeros(len(self.sizes))
        non_empty = self.sizes > 0
        scores[non_empty] = np.add.reduceat(
            products, start_offsets(self.sizes)[non_empty]
        )
        return scores

    def transposed_times(self, vector: np.ndarray, num_features: int) -> np.ndarray:
        sums = np.zeros(num_features, np.float32)
        np.add.at(
            sums,
            self.columns,
            np.repeat(vector.astype(np.float32), self.sizes) * self.values,
        )
        return sums


@dataclass(frozen=True)
class OrdinalModel:
    """The observed ``grades`` in ascending order, the ``thresholds`` between them and weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def to_json(self) -> str:
        """Serialise the model to a JSON string that ``from_json`` can load."""
        return json.dumps(
            {name: values.tolist() for name, values in vars(self).items()}
        )

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialise a model from the output of ``to_json``."""
        return cls(
            **{name: np.array(values) for name, values in json.loads(text).items()}
        )

    def predict(
        self, texts: pa.Array, least_grade: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected grade and ``P(grade >= least_grade)`` for each text."""
        words = TokenisedTexts.of(texts)
        scores = np.where(
            words.counts > 0, _SparseFeatures.of(words).times(self.weights), -np.inf
        )
        tail_probs = np.pad(
            _sigmoid(scores[:, None] - self.thresholds), [(0, 0), (1, 1)]
        )
        tail_probs[:, 0] = 1
        expected_grades = -np.diff(tail_probs, axis=1) @ self.grades
        return expected_grades, tail_probs[:, np.searchsorted(self.grades, least_grade)]

    def scores(
        self, spark: SparkSession, text: Column | str, least_grade: float
    ) -> Column:
        """Return a struct column of ``expected_grade`` and ``tail_probability``.

        The struct is null if the model was fitted on no ratings.
        """
        if not len(self.grades):
            return F.lit(None).cast(f"struct<{_SCORES_SCHEMA}>")
        model_bc = broadcast_model(spark, self)

        @F.arrow_udf(_SCORES_SCHEMA)
        def ordinal_scores(texts: pa.Array) -> pa.Array:
            predictions = np.empty((2, len(texts)))
            for rows in slice_by_bytes(texts):
                predictions[:, rows] = model_bc.value.predict(texts[rows], least_grade)
            return pa.StructArray.from_arrays(
                predictions, ["expected_grade", "tail_probability"]
            )

        return ordinal_scores(text)


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    max_entries: int = 8_000_000,
    penalty: float = 1e-3,
    iterations: int = 60,
    seed: int = 0,
) -> OrdinalModel:
    """Fit a model to the ``grade`` of each ``doc_id`` in ``ratings``; higher grades are better.

    Trains on a seeded sample of at most ``max_examples`` ratings, or fewer if their full texts
    exceed ``max_entries`` non-zero features in total (8 bytes each). ``penalty`` is the L2
    regularisation strength for informative features, relative to the summed loss.

    Ratings are ignored if the id or grade is null, or if the text is missing or has no words.
    Duplicate and conflicting ratings each count. If only one grade occurs, the model always
    predicts it.
    """
    valid_ratings = ratings.select("doc_id", F.col("grade").cast("double")).dropna()
    valid_ratings = valid_ratings.withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id", "grade")
    )
    sampled_ratings = F.broadcast(valid_ratings.orderBy("draw").limit(max_examples))
    texts = docs.select("doc_id", "text").join(sampled_ratings, "doc_id")
    examples = texts.select(
        F.xxhash64("draw", "text").alias("draw"), "grade", "text"
    ).mapInArrow(
        _featurise,
        "draw long, grade double, size long, columns array<int>, values array<float>",
    )
    valid_examples = materialize(examples.where("size > 0"))
    sample_grades, features = _collect_examples(
        _sample_examples(valid_examples, max_examples, max_entries)
    )
    # Otherwise Arrow would retain the sample's buffers for the rest of a long-running application.
    pa.default_memory_pool().release_unused()
    grades, labels = np.unique(sample_grades, return_inverse=True)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if len(grades) < 2:
        return OrdinalModel(grades, np.empty(0), weights)
    is_used = np.bincount(features.columns, minlength=len(weights)) > 0
    features = features._replace(columns=(np.cumsum(is_used) - 1)[features.columns])
    thresholds, weights[is_used] = _fit(
        features, labels, is_used.sum(), penalty, iterations
    )
    return OrdinalModel(grades, thresholds, weights)


def score_documents(
    docs: DataFrame,
    model: OrdinalModel,
    least_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` per row.

    ``kept`` is true if ``P(grade >= least_grade)`` is at least ``min_probability``. Null, empty or
    blank text gets the model's lowest grade. A model fitted on no ratings returns null scores and
    keeps every row. Null ids and duplicate rows are preserved, other columns are ignored, and empty
    input returns no rows.
    """
    scores = model.scores(docs.sparkSession, "text", least_grade).alias("scores")
    is_kept = _passes_threshold(F.col("scores"), min_probability).alias("kept")
    return docs.select("doc_id", scores).select("doc_id", "scores.*", is_kept)


def select_documents(
    docs: DataFrame,
    model: OrdinalModel,
    least_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that ``score_documents`` keeps, with all columns and without a shuffle."""
    scores = model.scores(docs.sparkSession, "text", least_grade)
    return docs.where(_passes_threshold(scores, min_probability))


def _passes_threshold(scores: Column, min_probability: float) -> Column:
    return F.coalesce(scores["tail_probability"] >= min_probability, F.lit(True))


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        columns, values, sizes = _SparseFeatures.of(TokenisedTexts.of(batch["text"]))
        offsets = np.append(start_offsets(sizes), len(values)).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, array) for array in (columns, values)
        ]
        yield pa.record_batch(
            [batch["draw"], batch["grade"], sizes, *list_arrays],
            ["draw", "grade", "size", "columns", "values"],
        )


def _sample_examples(
    examples: DataFrame, max_examples: int, max_entries: int
) -> DataFrame:
    """Select the examples with the lowest ``draw`` hashes, checking sizes before collecting any."""
    draw_stats = examples.groupBy("draw").agg(
        F.count("*").alias("n"), F.sum("size").alias("size")
    )
    draws = draw_stats.orderBy("draw").limit(max_examples).toArrow()
    within_limits = (np.cumsum(draws["n"]) <= max_examples) & (
        np.cumsum(draws["size"]) <= max_entries
    )
    cutoff = max(draws["draw"].to_numpy()[within_limits].tolist(), default=None)
    return examples.where(F.col("draw") <= F.lit(cutoff))


def _collect_examples(examples: DataFrame) -> tuple[np.ndarray, _SparseFeatures]:
    """Collect grades and features to the driver in ``draw`` order, copying them only once."""
    sample = examples.toArrow()
    order = np.argsort(sample["draw"].to_numpy())

    def flatten_column(name: str, dtype: type) -> np.ndarray:
        rows = [sample[name][row].values.to_numpy() for row in order.tolist()]
        return np.concatenate([np.empty(0, dtype), *rows])

    sizes = sample["size"].to_numpy()[order]
    features = _SparseFeatures(
        flatten_column("columns", np.intp), flatten_column("values", np.float32), sizes
    )
    return sample["grade"].to_numpy()[order], features


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def _compute_feature_relevance(
    features: _SparseFeatures, labels: np.ndarray, sum_squares: np.ndarray
) -> np.ndarray:
    """Estimate the probability that each feature's association with grade is not due to chance.

    Uses a log-likelihood ratio, corrected for the number of features tested. Informative features
    are penalised less, so a few rare words can outweigh thousands of uninformative ones.
    """
    priors = np.bincount(labels)[:, None] / len(labels)
    num_features = len(sum_squares)
    sums = np.stack(
        [
            features.transposed_times(labels == label, num_features)
            for label in range(len(priors))
        ]
    )
    grade_dist = np.maximum(sums / sums.sum(axis=0), 1e-12)
    effective_counts = sums.sum(axis=0) ** 2 / sum_squares
    return _sigmoid(
        effective_counts * (grade_dist * np.log(grade_dist / priors)).sum(axis=0)
        - np.log(20 * num_features)
    )


def _fit(
    features: _SparseFeatures,
    labels: np.ndarray,
    num_features: int,
    penalty: float,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the thresholds and weights that maximise the penalised likelihood.

    Thresholds are parameterised as the first threshold plus exponentiated increments, which keeps
    them ordered. Features are centred and scaled by frequency as preconditioning, which does not
    change the optimum.
    """
    num_thresholds = labels.max()
    mean = features.transposed_times(
        np.full(len(labels), 1 / len(labels)), num_features
    )
    squared_features = features._replace(values=features.values**2)
    sum_squares = squared_features.transposed_times(np.ones(len(labels)), num_features)
    penalties = penalty / np.maximum(
        _compute_feature_relevance(features, labels, sum_squares), _MIN_RELEVANCE
    )
    scale = (0.05 * sum_squares + penalties) ** -0.5

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = params[num_thresholds:] * scale
        return (
            np.cumsum(
                np.append(params[0] + mean @ weights, np.exp(params[1:num_thresholds]))
            ),
            weights,
        )

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = unpack(params)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = features.times(weights)
        upper = edges[labels + 1] - scores
        lower = edges[labels] - scores
        # sigmoid(upper) - sigmoid(lower) equals sigmoid(upper) * sigmoid(-lower) * gap.
        gap = -np.expm1(lower - upper)
        loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap))
        grad_upper = -_sigmoid(-upper) - (1 / gap - 1)
        grad_lower = _sigmoid(lower) + (1 / gap - 1)
        grad_edges = np.bincount(labels + 1, grad_upper) + np.bincount(
            labels, grad_lower, num_thresholds + 2
        )
        grad_increments = np.cumsum(grad_edges[num_thresholds:0:-1])[::-1]
        grad_weights = (
            features.transposed_times(-grad_upper - grad_lower, num_features)
            + grad_increments[0] * mean
        )
        grad_increments[1:] *= np.exp(params[1:num_thresholds])
        grad = np.concatenate(
            [grad_increments, (grad_weights + penalties * weights) * scale]
        )
        return loss + penalties @ weights**2 / 2, grad

    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    log_odds = np.log(cumulative_probs / (1 - cumulative_probs))
    init_params = np.concatenate(
        [log_odds[:1], np.log(np.diff(log_odds)), np.zeros(num_features)]
    )
    return unpack(_minimise(loss_and_grad, init_params, iterations))


def _minimise(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise the loss using L-BFGS with a backtracking line search."""
    loss, grad = loss_and_grad(params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=8)
    for _ in range(iterations):
        step, alphas = -grad, []
        for param_delta, grad_delta, curvature in reversed(history):
            alphas.append(param_delta @ step / curvature)
            step -= alphas[-1] * grad_delta
        if history:
            step *= history[-1][2] / (history[-1][1] @ history[-1][1])
        else:
            step /= max(np.linalg.norm(grad), 1)
        for (param_delta, grad_delta, curvature), alpha in zip(
            history, reversed(alphas)
        ):
            step += (alpha - grad_delta @ step / curvature) * param_delta
        for _ in range(30):
            with np.errstate(all="ignore"):
                new_loss, new_grad = loss_and_grad(params + step)
            if new_loss < loss + 1e-4 * (grad @ step):
                break
            step /= 2
        else:
            break
        if (curvature := step @ (new_grad - grad)) > 0:
            history.append((step, new_grad - grad, curvature))
        params = params + step
        improvement = loss - new_loss
        loss = new_loss
        grad = new_grad
        if improvement < 1e-5 * loss:
            break
    return params
