"""A weakly supervised text quality classifier that needs no manual labels.

Overlapping heuristic labeling functions vote on every text. Expectation-maximization (Dawid and Skene, 1979)
estimates their accuracies from their agreement and converts a text's votes into the probability that it is good.
These soft labels train a linear model on hashed features, which then scores the corpus.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmeter.llm.arrays import segment_ids, run_starts, mix64
from shelfmeter.llm.batches import derive_columns, pack_binary, unpack_binary
from shelfmeter.llm.words import Words
from shelfmeter.workspace import snapshot

ABSTAIN, GOOD, BAD = range(3)

# Thresholds on the fraction of flagged words: each function votes GOOD below the first and BAD above the second.
LABELING_FUNCTIONS = {
    "words_with_symbols": (0.10, 0.25),
    "words_with_several_marks": (0.15, 0.40),
    "words_without_letters": (0.15, 0.30),
    "words_in_capitals": (0.15, 0.40),
    "irregular_words": (0.20, 0.33),
    "doubled_words": (0.10, 0.30),
    "recurring_word_pairs": (0.50, 0.70),
    "words_in_repeated_passages": (0.30, 0.70),
}

NUM_FEATURES = 1024

# Pseudocount added to the denominator of word fractions, so a few unusual words do not mark a short text as bad.
_PRIOR_WORDS = 12

_LOWER, _UPPER, _DIGIT, _MARK, _SYMBOL, _OTHER = range(6)
_PROSE_PUNCTUATION = ".,;:!?'\"()-"


@dataclass(frozen=True, eq=False)
class LabelModel:
    """The class prior for good texts, and each labeling function's accuracy on good and bad texts."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, *, iterations: int = 500
    ) -> LabelModel:
        """Fit the model by expectation-maximization on the distinct rows of `votes` and their text `counts`.

        The priors assume that a labeling function rarely rejects a good text and detects about half of the bad
        ones. They prevent a corpus with no bad texts from being split into two classes.
        """
        good_votes = votes == GOOD
        bad_votes = votes == BAD
        posterior = 0.5 ** bad_votes.sum(axis=1)
        for _ in range(iterations):
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            model = cls(
                (good_counts.sum() + 1) / (counts.sum() + 2),
                (good_counts @ good_votes + 19.8)
                / (good_counts @ (good_votes | bad_votes) + 20),
                (bad_counts @ bad_votes + 2)
                / (bad_counts @ (good_votes | bad_votes) + 4),
            )
            previous = posterior
            posterior = model.posterior(votes)
            if np.allclose(previous, posterior, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its votes."""
        good_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_log_ratio = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return _sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_log_ratio
            - (votes == BAD) @ bad_log_ratio
        )


@dataclass(frozen=True, eq=False)
class QualityModel:
    """The label model and the classifier `weights`: one per hashed feature, followed by the intercept."""

    labels: LabelModel
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame, *, max_training_texts: int = 8192, penalty: float = 0.01
) -> QualityModel:
    """Fit the label model on every `text` in `docs`, and the classifier on at most `max_training_texts`.

    Texts are deduplicated so that copies cannot bias the model, and texts with no words are excluded. Training
    texts are sampled by hash, so the model does not depend on row order or partitioning. Only their features
    (4 KB each) are collected to the driver. With no training texts, the classifier scores every document 0.5.
    """
    texts = docs.select(_sampling_hash().alias("draw"), "text")
    votes = derive_columns(texts, ["text"], "ballot int", _compute_vote_codes).filter(
        F.col("ballot").isNotNull()
    )
    distinct_votes = snapshot(votes.distinct())
    vote_counts = np.array(
        sorted(distinct_votes.groupBy("ballot").count().collect()), np.int64
    ).reshape(-1, 2)
    label_model = LabelModel.fit(_decode_votes(vote_counts[:, 0]), vote_counts[:, 1])

    # Prefilter to twice the expected hash range, which leaves enough rows and avoids each task sending its own top N.
    sample_fraction = min(
        1.0, 2 * (max_training_texts + 50) / max(1, vote_counts[:, 1].sum())
    )
    sample = (
        distinct_votes.filter(F.col("draw") <= sample_fraction * 2.0**63)
        .orderBy("draw")
        .limit(max_training_texts)
    )
    hash_cutoff = sample.agg(F.max("draw")).first()[0]
    train_texts = texts.filter(F.col("draw") <= F.lit(hash_cutoff)).dropDuplicates(
        ["draw"]
    )
    examples = derive_columns(
        train_texts, ["text"], "ballot int, features binary", _build_examples
    ).filter(F.col("ballot").isNotNull())
    train_table = examples.toArrow().sort_by("draw")
    features = unpack_binary(train_table["features"].combine_chunks(), np.float32)[
        0
    ].reshape(-1, NUM_FEATURES + 1)
    targets = label_model.posterior(_decode_votes(train_table["ballot"].to_numpy()))
    return QualityModel(label_model, _fit_logistic(features, targets, penalty))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.5,
    keep_text: bool = False,
) -> DataFrame:
    """Add a `quality` score from 0 to 1 for each `text`, and a `kept` flag for scores at or above `threshold`.

    Null texts and texts with no words score 0. Texts are never truncated. Rows are scored independently, so
    duplicates are preserved and empty input returns no rows. Other columns pass through unless an added column
    has the same name; `text` is retained only if `keep_text` is set.
    """
    weights = model.weights

    def score_batch(texts: pa.Array) -> tuple:
        words = Words(texts)
        quality = np.where(
            words.counts > 0,
            _sigmoid((_extract_features(words) * weights).sum(axis=1)),
            0.0,
        )
        return quality, quality >= threshold

    return derive_columns(
        docs,
        ["text"],
        "quality double, kept boolean",
        score_batch,
        keep_sources=keep_text,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Filter `docs` to the rows that `score_quality` flags as `kept`, preserving the input columns."""
    temp_names = [
        name if name.lower() == "text" else f"c{position}"
        for position, name in enumerate(docs.columns)
    ]
    scored = score_quality(
        docs.toDF(*temp_names), model, threshold=threshold, keep_text=True
    )
    return scored.filter("kept").select(*temp_names).toDF(*docs.columns)


def _sampling_hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("text"), 1)


class _WordShapes:
    """The character classes of each word's `first` and `last` byte, and its per-class `counts`, capped at 2."""

    def __init__(self, words: Words) -> None:
        class_lookup = np.full(256, _OTHER, np.uint8)
        class_lookup[0x80:] = _LOWER
        for char_class, characters in (
            (_LOWER, string.ascii_lowercase),
            (_UPPER, string.ascii_uppercase),
            (_DIGIT, string.digits),
            (_SYMBOL, string.punctuation),
            (_MARK, _PROSE_PUNCTUATION),
        ):
            class_lookup[list(characters.encode())] = char_class
        char_classes = class_lookup[words.data]
        self.first = char_classes[words.starts]
        self.last = char_classes[words.ends - 1]
        # Nearly all bytes are lowercase letters, so count only the other classes directly.
        non_lower = np.flatnonzero(words.in_word & (char_classes != _LOWER))
        bins = char_classes[non_lower].astype(np.int64) * len(
            words.starts
        ) + np.searchsorted(words.ends, non_lower)
        counts = np.bincount(bins, minlength=6 * len(words.starts)).reshape(6, -1)
        counts[_LOWER] = words.ends - words.starts - counts.sum(axis=0)
        self.in_capitals = (counts[_UPPER] > 1) & (counts[_UPPER] > counts[_LOWER])
        self.counts = np.minimum(counts, 2).astype(np.uint8)

    def shapes(self) -> np.ndarray:
        shapes = self.first.astype(np.uint16) * 6 + self.last
        for counts in self.counts:
            shapes = shapes * 3 + counts
        return shapes.astype(np.uint64)


def _is_repeated_word(words: Words) -> np.ndarray:
    repeats_previous = ~run_starts(words.hashes())
    repeats_previous[words.bounds[:-1][words.counts > 0]] = False
    return repeats_previous


def _compute_votes(words: Words) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeling function."""
    shapes = _WordShapes(words)
    flags = {
        "words_with_symbols": shapes.counts[_SYMBOL] > 0,
        "words_with_several_marks": shapes.counts[_MARK] + shapes.counts[_SYMBOL] > 1,
        "words_without_letters": shapes.counts[_LOWER] + shapes.counts[_UPPER] == 0,
        "words_in_capitals": shapes.in_capitals,
        "doubled_words": _is_repeated_word(words),
    }
    # This function overlaps with all the others, so spelling and repetition defects map to the same latent class.
    flags["irregular_words"] = np.logical_or.reduce(
        [*flags.values(), words.window_counts(5) > 3]
    )
    flags["recurring_word_pairs"] = words.window_counts(2) > 2
    flags["words_in_repeated_passages"] = words.in_repeated_window(5)
    fractions = np.stack(
        [
            words.count_words(flags[name]) / (words.counts + _PRIOR_WORDS)
            for name in LABELING_FUNCTIONS
        ],
        axis=1,
    )
    good_below, bad_above = np.array(list(LABELING_FUNCTIONS.values())).T
    return np.select(
        [fractions < good_below, fractions > bad_above], [GOOD, BAD], ABSTAIN
    )


def _encode_votes(words: Words) -> pa.Array:
    """Encode each text's votes as a base-3 integer, or null if the text has no words."""
    return pa.array(
        _compute_votes(words) @ 3 ** np.arange(len(LABELING_FUNCTIONS)),
        mask=words.counts == 0,
    )


def _decode_votes(vote_codes: np.ndarray) -> np.ndarray:
    return vote_codes[:, None] // 3 ** np.arange(len(LABELING_FUNCTIONS)) % 3


def _compute_vote_codes(texts: pa.Array) -> list:
    return [_encode_votes(Words(texts))]


def _build_examples(texts: pa.Array) -> tuple:
    words = Words(texts)
    return _encode_votes(words), pack_binary(
        _extract_features(words).ravel(), np.arange(len(texts) + 1) * (NUM_FEATURES + 1)
    )


def _extract_features(words: Words) -> np.ndarray:
    """Return each text's hashed feature frequencies, followed by a constant 1 for the intercept.

    Each word contributes three features: the word, its shape, and how often the trigram it starts occurs in the text.
    """
    repetition = 2 * np.minimum(np.ceil(np.log2(words.window_counts(3))), 3).astype(
        np.uint64
    ) + _is_repeated_word(words)
    row_offsets = segment_ids(words.bounds) * (NUM_FEATURES + 1)
    counts = np.zeros(len(words.counts) * (NUM_FEATURES + 1), np.int64)
    for hashes in (
        words.hashes(),
        mix64(_WordShapes(words).shapes(), 1),
        mix64(repetition, 2),
    ):
        counts += np.bincount(
            row_offsets + (hashes % NUM_FEATURES).view(np.int64), minlength=len(counts)
        )
    features = (
        counts.reshape(-1, NUM_FEATURES + 1) / (words.counts[:, None] + _PRIOR_WORDS)
    ).astype(np.float32)
    features[:, NUM_FEATURES] = 1
    return features


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression on soft labels, using Newton's method with backtracking line search."""

    def compute_logits(coefs: np.ndarray) -> np.ndarray:
        return (features @ coefs.astype(np.float32)).astype(np.float64)

    def compute_loss(coefs: np.ndarray) -> float:
        logits = compute_logits(coefs)
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalty / 2 * coefs @ coefs

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        predicted = _sigmoid(compute_logits(weights))
        gradient = (predicted - targets).astype(
            np.float32
        ) @ features + penalty * weights
        scaled = (
            features
            * np.sqrt(predicted * (1 - predicted) + 1e-9).astype(np.float32)[:, None]
        )
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(weights)), gradient
        )
        previous_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights - step)) > previous_loss and np.abs(
            step
        ).max() > 1e-9:
            step /= 2
        weights -= step
        if previous_loss - new_loss <= 1e-3 * previous_loss:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
