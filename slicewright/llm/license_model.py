"""Train the license classifier: logistic regressions on word unigrams and bigrams."""

import random
import re
from collections.abc import Mapping, Sequence
from functools import cache
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

from slicewright.llm.license_examples import FILLER, Example, build_training_examples
from slicewright.llm.license_texts import FAMILIES, LicenseFamily

# Matches a word in lowercased text. The pattern behaves the same in Python and Java.
WORD = "[a-z0-9À-῿]+"
# N-grams made up only of stop words are dropped, so ordinary prose produces very few features.
STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with".split()
)
# Number of length buckets. Paragraphs are bucketed by the bit length of their word count, capped at this value.
LENGTH_CLASSES = 5

_TRAINING_STEPS = 100
_REGULARIZATION = 1e-5
_HOLDOUT_INTERVAL = 4


class LicenseModel(NamedTuple):
    """A trained classifier, with one row of weights per feature and each family's templates as feature indices.

    The first weight column predicts whether a paragraph states license terms, and is trained across all families.
    The other columns predict whether it mentions each of the ``families`` (multi-label). A family's probability is
    the product of the two predictions, and ``unknown`` gets the probability that the paragraph states none.

    A paragraph's logits are the sum of the weight rows of its distinct features, divided by the square root of their
    count, plus the ``bias`` row for its length bucket. The bias distinguishes a title from a passing mention.
    """

    families: list[str]
    features: list[str]
    weights: np.ndarray
    bias: np.ndarray
    templates: dict[str, list[list[int]]]


def tokenize_words(paragraph: str) -> list[str]:
    return re.findall(WORD, paragraph.lower())


def ngrams(paragraph: str) -> set[str]:
    words = tokenize_words(paragraph)
    grams = [*zip(words), *pairwise(words)]
    return {
        " ".join(gram)
        for gram in grams
        if not STOP_WORDS.issuperset(gram) and FILLER not in gram
    }


@cache
def standard_model() -> LicenseModel:
    """Return the model trained on the built-in license families."""
    return fit(build_training_examples())


def fit(
    examples: Sequence[Example],
    families: Mapping[str, LicenseFamily] = FAMILIES,
    max_examples: int = 20_000,
) -> LicenseModel:
    """Fit the classifier on a sample of at most ``max_examples`` examples.

    Probabilities are calibrated on a holdout of a quarter of the groups, using a model trained without them. For the
    built-in examples, this holds out entire sentence templates and entire licenses that must be classified as unknown.
    """
    sample = random.Random(0).sample(examples, min(len(examples), max_examples))
    sample = [(example, grams) for example in sample if (grams := ngrams(example.text))]
    templates = {
        name: [_template_features(text) for texts in family for text in texts]
        for name, family in families.items()
    }
    features = sorted(
        set().union(*(grams for _, grams in sample), *sum(templates.values(), []))
    )
    feature_index = {gram: index for index, gram in enumerate(features)}
    holdout_groups = _select_holdout_groups([example for example, _ in sample])

    def build_matrix(*holdout_flags: bool) -> _DesignMatrix:
        return _DesignMatrix(
            [
                pair
                for pair in sample
                if (pair[0].group in holdout_groups) in holdout_flags
            ],
            feature_index,
            list(families),
        )

    scale, shift = 1.0, 0.0
    if holdout_groups:
        holdout = build_matrix(True)
        logits = holdout.logits(_fit_weights(build_matrix(False)))
        terms_calibration, family_calibration = (
            _fit_calibration(logits[:, cols], holdout.labels[:, cols])
            for cols in (0, slice(1, None))
        )
        scale, shift = np.transpose(
            [terms_calibration, *[family_calibration] * len(families)]
        )
    weights, bias = np.split(
        _fit_weights(build_matrix(True, False)).astype(float) * scale, [len(features)]
    )
    templates = {
        name: [sorted(map(feature_index.get, grams)) for grams in gram_sets if grams]
        for name, gram_sets in templates.items()
    }
    return LicenseModel(
        list(families), features, weights.round(3), bias + shift, templates
    )


def _template_features(text: str) -> set[str]:
    """Return the text's bigrams, falling back to unigrams if it has none."""
    return {gram for gram in ngrams(text) if " " in gram} or ngrams(text)


def _select_holdout_groups(examples: list[Example]) -> set[str]:
    """Select holdout groups, stratified by whether they state terms and whether they mention a family."""
    groups = sorted(
        {
            (example.states, bool(example.families), example.group)
            for example in examples
            if example.group
        }
    )
    return {group for *_, group in groups[_HOLDOUT_INTERVAL - 1 :: _HOLDOUT_INTERVAL]}


class _DesignMatrix:
    """Sparse example-by-feature matrix. The last columns one-hot encode the length bucket."""

    def __init__(
        self,
        examples: list[tuple[Example, set[str]]],
        feature_index: dict[str, int],
        families: list[str],
    ):
        self.n_columns = len(feature_index) + LENGTH_CLASSES
        self.labels = np.array(
            [
                [example.states, *(name in example.families for name in families)]
                for example, _ in examples
            ]
        )
        columns = []
        values = []
        sizes = np.array([len(grams) + 1 for _, grams in examples])
        for example, grams in examples:
            length_bucket = (
                min(len(tokenize_words(example.text)).bit_length(), LENGTH_CLASSES) - 1
            )
            columns += [
                *sorted(map(feature_index.get, grams)),
                len(feature_index) + length_bucket,
            ]
            values += [len(grams) ** -0.5] * len(grams) + [1]
        self._columns = np.array(columns)
        self._values = np.array(values, np.float32)
        self._rows = np.repeat(np.arange(len(sizes)), sizes)
        self._starts = np.cumsum(sizes) - sizes

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.add.reduceat(
                    label_weights[self._columns] * self._values, self._starts
                )
                for label_weights in weights.T
            ]
        )

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(
                self._columns, label_errors[self._rows] * self._values, self.n_columns
            )
            for label_errors in errors.T
        ]
        return np.column_stack(sums) / len(errors)


def _fit_weights(matrix: _DesignMatrix) -> np.ndarray:
    """Minimize the L2-regularized log loss with Adam."""
    weights, first_moment, second_moment = np.zeros(
        (3, matrix.n_columns, matrix.labels.shape[1]), np.float32
    )
    for step in range(1, _TRAINING_STEPS + 1):
        errors = 0.5 + 0.5 * np.tanh(matrix.logits(weights) / 2) - matrix.labels
        gradient = matrix.gradient(errors) + _REGULARIZATION * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += (gradient**2 - second_moment) / min(step, 20)
        weights -= (
            (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
    return weights


def _fit_calibration(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the logit scale and shift that minimize log loss (Platt scaling)."""

    def log_loss(params: tuple[float, float]) -> float:
        return np.logaddexp(
            0, np.where(labels, -1, 1) * (logits * params[0] + params[1])
        ).sum()

    return min(
        product(np.geomspace(0.4, 2.5, 13), np.linspace(-3, 3, 13)), key=log_loss
    )
