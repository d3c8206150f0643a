"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context, and a document's score
is the sum of those conditional log-probabilities. To keep the softmax small, a network predicts
the word's class, and corpus-wide counts give the word's probability within that class. Frequent
word counts are broadcast; rare word counts stay distributed and are joined in.

The network is trained on every word in the corpus. In each of a few passes, tasks train local
replicas on the next shard of documents, and the replicas are averaged (McMahan et al., 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotgrid.llm.sharing import broadcast_model
from slotgrid.llm.window_network import WindowNetwork
from slotgrid.llm.words import (
    TokenisedTexts,
    to_binary_array,
    split_batches,
    concat_ranges,
    start_offsets,
)
from slotgrid.operators.batches import iter_chunks
from slotgrid.operators.joins import lookup_join
from slotgrid.storage.scratch import materialize
from slotgrid.storage.table import Table

_MAX_VOCAB_WORD_LENGTH = 64
_TOKENS_SCHEMA = (
    "doc_id long, turn int, ids binary, rare array<struct<word: string, times: long>>"
)
_SCORES_SCHEMA = "row long, doc_id long, n_tokens long, log_likelihood double"

# Number of tasks that sum the trained replicas. Only their partial sums reach the driver.
_AGGREGATION_TASKS = 32

# Per-step decay towards the starting parameters, which keeps replicas close enough to average.
_REGULARISATION_STRENGTH = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each document is read once per epoch, in one of the ``passes``."""

    vocabulary_size: int = 65_535
    epochs: int = 1
    passes: int = 3
    batch_size: int = 1024
    learning_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Token ids for frequent words, with the per-id lookup arrays that the network uses.

    Id 0 represents all rare (out-of-vocabulary) words. They form one class, in which unseen words
    get a count of 1. ``within_class[0]`` is the log-probability of a single occurrence; adding a
    rare word's log count gives its own log-probability. The other classes are alphabetical ranges
    with roughly equal counts, which separates scripts, capitalised words and common words.
    """

    ids: dict[str, int]
    counts: np.ndarray
    classes: np.ndarray
    within_class: np.ndarray
    inputs: np.ndarray

    @classmethod
    def of(
        cls,
        words: list[str],
        counts: np.ndarray,
        rare_total: int,
        network: WindowNetwork,
    ) -> Self:
        """Build a vocabulary from sorted ``words``, their ``counts`` and the rare token total."""
        counts = np.append(max(rare_total, 1), counts)
        quantiles = (start_offsets(counts[1:]) + counts[1:] / 2) / max(
            counts[1:].sum(), 1
        )
        classes = np.append(0, 1 + quantiles * (network.classes - 1)).astype(np.int64)
        within_class = np.log(counts / np.bincount(classes, counts)[classes])
        within_class[0] = -np.log(rare_total + 1)
        # Input 0 is a document boundary. Top words get their own input; the rest use their class's.
        inputs = 1 + classes
        ids_by_frequency = 1 + np.argsort(-counts[1:], kind="stable")
        top_ids = ids_by_frequency[: network.inputs - network.classes - 1]
        inputs[top_ids] = network.classes + 1 + np.arange(len(top_ids))
        ids = {word: token_id for token_id, word in enumerate(words, start=1)}
        return cls(ids, counts, classes, within_class, inputs)

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that fits every token id."""
        return np.min_scalar_type(len(self.ids))


@dataclass(frozen=True)
class MaskedModel:
    """A trained network, its vocabulary, and the count ``n`` of each repeated rare ``word``.

    ``rare_counts`` is backed by shared scratch storage and is valid until the application ends.
    """

    vocabulary: Vocabulary
    network: WindowNetwork
    parameters: np.ndarray
    rare_counts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` per row.

        Every word is scored using natural logarithms, and context windows never cross document
        boundaries. Null, empty or blank text has no tokens, a log-likelihood of 0 and a null
        perplexity. Null ids and duplicate rows are preserved, other columns are ignored, and empty
        input returns no rows.
        """
        vocabulary = broadcast_model(docs.sparkSession, self.vocabulary)
        return self._score_tokens(
            materialize(_tokenise_documents(docs, vocabulary, F.lit(0))), vocabulary
        )

    def _score_tokens(self, tokens: DataFrame, vocabulary: Broadcast) -> DataFrame:
        """Score ``tokens``, which must be materialised so both reads see the same ``row`` ids."""
        score_fn = partial(
            _score, vocabulary=vocabulary, network=self.network, model=self.parameters
        )
        base_scores = tokens.select("row", "doc_id", "ids").mapInArrow(
            score_fn, _SCORES_SCHEMA
        )
        rare_matches = lookup_join(
            tokens.select("row", F.inline("rare")), self.rare_counts, "word"
        )
        corrections = rare_matches.groupBy("row").agg(
            F.sum(F.col("times") * F.log("n")).alias("gain")
        )
        log_likelihood = (F.col("log_likelihood") + F.zeroifnull("gain")).alias(
            "log_likelihood"
        )
        scores = base_scores.join(corrections, "row", "left").select(
            "doc_id", "n_tokens", log_likelihood
        )
        perplexity = F.exp(-F.try_divide("log_likelihood", "n_tokens"))
        return scores.withColumn("pseudo_perplexity", perplexity)


def train_and_score(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    training: TrainingConfig = TrainingConfig(),
) -> tuple[MaskedModel, DataFrame]:
    """Train on all of ``docs`` and return the model and their scores (see ``MaskedModel.score``).

    Token ids are written once to shared scratch storage, partitioned so that each pass reads only
    its own shard.
    """
    if network.classes < 2 or network.inputs <= network.classes:
        raise ValueError(
            "a network needs at least two classes, and more inputs than classes"
        )
    spark = docs.sparkSession
    vocabulary, rare_counts = _build_vocabulary(docs, network, training.vocabulary_size)
    vocabulary_bc = broadcast_model(spark, vocabulary)
    tokens_table = Table.scratch(spark, "tokens")
    shard_id = F.pmod(F.xxhash64(F.lit(training.seed), "doc_id"), training.passes)
    tokens_table.replace(
        _tokenise_documents(docs, vocabulary_bc, shard_id), partition_by=["turn"]
    )
    class_counts = np.bincount(vocabulary.classes, vocabulary.counts, network.classes)
    parameters = network.initial(class_counts, training.seed)
    for pass_index, shard_id in enumerate(
        list(range(training.passes)) * training.epochs
    ):
        trainer = _Trainer(vocabulary_bc, network, training, parameters, pass_index)
        shard_df = tokens_table.read().where(F.col("turn") == shard_id).select("ids")
        parameters = _average_parameters(
            shard_df.mapInArrow(trainer.train, "sums binary"), parameters
        )
    model = MaskedModel(vocabulary, network, parameters, rare_counts)
    return model, model._score_tokens(tokens_table.read(), vocabulary_bc)


def _build_vocabulary(
    docs: DataFrame, network: WindowNetwork, max_size: int
) -> tuple[Vocabulary, DataFrame]:
    """Return a vocabulary of up to ``max_size`` words, and the counts of the remaining words.

    Both exclude words that occur only once.
    """
    partial_counts = docs.select("text").mapInArrow(_count_words, "word string, n long")
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    is_eligible = (F.col("n") > 1) & (F.length("word") <= _MAX_VOCAB_WORD_LENGTH)
    # Safe to collect: a corpus of N tokens has fewer than sqrt(2 * N) distinct word counts.
    histogram = (
        counts.groupBy(is_eligible, "n")
        .count()
        .toArrow()
        .sort_by([("n", "descending")])
    )
    eligible, frequencies, num_words = (
        column.to_numpy() for column in histogram.columns
    )
    is_known = eligible & (np.cumsum(num_words * eligible) <= max_size)
    min_count = F.lit(min(frequencies[is_known].tolist(), default=None))
    in_vocab = F.coalesce(is_eligible & (F.col("n") >= min_count), F.lit(False))
    vocab_counts = counts.where(in_vocab).toArrow().sort_by("word")
    words = vocab_counts["word"].to_pylist()
    rare_total = frequencies[~is_known] @ num_words[~is_known]
    vocabulary = Vocabulary.of(words, vocab_counts["n"].to_numpy(), rare_total, network)
    return vocabulary, counts.where(~in_vocab & (F.col("n") > 1))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch_words(words: TokenisedTexts) -> pa.RecordBatch:
        return pa.record_batch({"word": words.vocabulary, "n": np.bincount(words.ids)})

    for chunk in iter_chunks(
        count_batch_words(TokenisedTexts.of(batch["text"]))
        for batch in split_batches(batches)
    ):
        totals = chunk.group_by("word", use_threads=False).aggregate([("n", "sum")])
        yield from totals.select(["word", "n_sum"]).rename_columns(
            ["word", "n"]
        ).to_batches()


def _tokenise_documents(
    docs: DataFrame, vocabulary: Broadcast, shard_id: Column
) -> DataFrame:
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            vocab = vocabulary.value
            words = TokenisedTexts.of(batch["text"])
            unique_words = words.vocabulary.to_numpy(zero_copy_only=False)
            ids = np.fromiter(
                map(vocab.ids.get, unique_words, repeat(0)), vocab.id_type
            )[words.ids]
            tokens = batch.drop_columns("text").append_column(
                "ids", to_binary_array(ids, words.counts)
            )
            yield tokens.append_column("rare", _count_per_text(words, ids == 0))

    input_df = docs.select(
        F.col("doc_id").cast("long"), "text", shard_id.cast("int").alias("turn")
    )
    # Add a surrogate key, since document ids may be null or duplicated.
    return input_df.mapInArrow(tokenise, _TOKENS_SCHEMA).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _count_per_text(words: TokenisedTexts, mask: np.ndarray) -> pa.Array:
    """Count the tokens selected by ``mask``, returning (``word``, ``times``) structs per text."""
    vocab_size = max(len(words.vocabulary), 1)
    keys, counts = np.unique(
        words.owners[mask] * vocab_size + words.ids[mask], return_counts=True
    )
    selected_words = words.vocabulary.take(keys % vocab_size)
    entries = pa.StructArray.from_arrays(
        [selected_words, pa.array(counts)], ["word", "times"]
    )
    offsets = np.searchsorted(keys // vocab_size, np.arange(len(words.counts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)


class _ContextWindows:
    """A batch of tokenised documents, flattened and padded for context window lookups."""

    def __init__(self, ids: pa.Array, vocabulary: Vocabulary, window: int):
        self.ids = np.frombuffer(
            b"".join(ids.to_numpy(zero_copy_only=False)), vocabulary.id_type
        )
        self.counts = (
            pc.binary_length(ids).to_numpy().astype(np.int64) // self.ids.itemsize
        )
        padding_offsets = window * np.arange(1, len(ids) + 1)
        self._places = concat_ranges(
            start_offsets(self.counts) + padding_offsets, self.counts
        )
        self._inputs = np.zeros(len(self.ids) + padding_offsets[-1] + window, np.int32)
        self._inputs[self._places] = vocabulary.inputs[self.ids]
        self._around = np.array([*range(-window, 0), *range(1, window + 1)])
        self._classes = vocabulary.classes

    def examples(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return each selected token's context (excluding the token itself) and target class."""
        contexts = self._inputs.take(self._places[indices, None] + self._around)
        return contexts.astype(np.intp), self._classes.take(self.ids[indices])


@dataclass(frozen=True)
class _Trainer:
    """Runs one RMSProp pass over a partition's shuffled tokens, from the ``start`` parameters."""

    vocabulary: Broadcast
    network: WindowNetwork
    training: TrainingConfig
    start: np.ndarray
    number: int

    def train(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters = self.start.copy()
        avg_sq_grad = np.zeros_like(self.start)
        num_tokens = 0
        learning_rate = self.training.learning_rate / (1 + self.number)
        for step, (contexts, classes) in enumerate(self._minibatches(batches), start=1):
            grad = self.network.gradient(parameters, contexts, classes)
            # The epsilon stops the averages of unused inputs decaying to slow subnormal floats.
            avg_sq_grad += 0.01 * (grad * grad + 1e-8 - avg_sq_grad)
            parameters -= (
                learning_rate * (1 - 0.99**step) ** 0.5 * grad / np.sqrt(avg_sq_grad)
            )
            parameters -= _REGULARISATION_STRENGTH * (parameters - self.start)
            num_tokens += len(classes)
        if num_tokens:
            yield pa.record_batch(
                {"sums": [(np.append(1.0, parameters) * num_tokens).tobytes()]}
            )

    def _minibatches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        batch_size = self.training.batch_size
        partition_id = TaskContext.get().partitionId()
        rng = np.random.default_rng([self.training.seed, self.number, partition_id])
        for batch in split_batches(batches, "ids"):
            windows = _ContextWindows(
                batch["ids"], self.vocabulary.value, self.network.window
            )
            order = rng.permutation(len(windows.ids))
            for offset in range(0, len(order), batch_size):
                yield windows.examples(order[offset : offset + batch_size])


def _average_parameters(weighted_df: DataFrame, fallback: np.ndarray) -> np.ndarray:
    """Return the token-weighted average of the parameters, or ``fallback`` if there are no rows.

    Each row holds a token count followed by the parameters multiplied by that count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(row.as_py()) for batch in batches for row in batch["sums"]
        )
        if np.ndim(total):
            yield pa.record_batch({"sums": [total.tobytes()]})

    sums = (
        weighted_df.repartition(_AGGREGATION_TASKS)
        .mapInArrow(sum_partition, "sums binary")
        .toArrow()
    )
    total = sum(np.frombuffer(row.as_py()) for row in sums["sums"])
    return (total[1:] / total[0]).astype(np.float32) if len(sums) else fallback


def _score(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Broadcast,
    network: WindowNetwork,
    model: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids"):
        windows = _ContextWindows(batch["ids"], vocabulary.value, network.window)
        log_probs = vocabulary.value.within_class[windows.ids]
        for offset in range(0, len(log_probs), 1024):
            indices = slice(offset, offset + 1024)
            log_probs[indices] += network.log_probabilities(
                model, *windows.examples(indices)
            )
        doc_indices = np.repeat(np.arange(len(batch)), windows.counts)
        log_likelihoods = np.bincount(doc_indices, log_probs, len(batch)).astype(
            np.float64
        )
        result = batch.drop_columns("ids").append_column(
            "n_tokens", pa.array(windows.counts)
        )
        yield result.append_column("log_likelihood", pa.array(log_likelihoods))
