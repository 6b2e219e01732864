"""Heuristic labelling functions for text quality. They are noisy and overlap, and each detects only some junk."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from postloom.llm.kernels.word_traits import (
    LETTER,
    LOWER,
    OTHER_LETTER,
    SYMBOL,
    UPPER,
    WordFeatures,
)
from postloom.llm.label_model import ABSTAIN, GOOD, JUNK

MIN_WORDS = 4


class LabellingFunction(NamedTuple):
    """Labels a text by the fraction of its words that match the ``trait`` predicate.

    A fraction at or beyond the ``good`` or ``junk`` threshold is a vote for that class. The function abstains
    between the thresholds, and on texts with fewer than ``min_words`` words.
    """

    name: str
    trait: Callable[[WordFeatures], np.ndarray]
    good: float
    junk: float
    min_words: int = MIN_WORDS


def _is_all_caps(words: WordFeatures) -> np.ndarray:
    return words.has(UPPER) & ~words.has(LOWER) & (words.size > 1)


def _is_plain_word(words: WordFeatures) -> np.ndarray:
    return (
        words.has(LOWER | OTHER_LETTER)
        & ~words.has(SYMBOL)
        & ~words.ends_in_doubled_sign
        & (words.word_gap != 1)
    )


LABELLING_FUNCTIONS = (
    LabellingFunction("ordinary words", _is_plain_word, good=0.85, junk=0.6),
    LabellingFunction("symbols", lambda words: words.has(SYMBOL), good=0.05, junk=0.3),
    LabellingFunction("shouting", _is_all_caps, good=0.1, junk=0.5),
    LabellingFunction(
        "doubled signs", lambda words: words.ends_in_doubled_sign, good=0.05, junk=0.3
    ),
    LabellingFunction(
        "words without letters", lambda words: ~words.has(LETTER), good=0.1, junk=0.3
    ),
    LabellingFunction(
        "stutter", lambda words: words.word_gap == 1, good=0.05, junk=0.3
    ),
    LabellingFunction(
        "small vocabulary",
        lambda words: (words.word_gap > 0) & (words.word_gap <= 50),
        good=0.35,
        junk=0.6,
    ),
    LabellingFunction(
        "repeated phrases", lambda words: words.phrase_gap > 0, good=0.2, junk=0.7
    ),
    LabellingFunction(
        "function words",
        lambda words: words.is_function_word | words.is_other_script,
        0.1,
        0.03,
        min_words=40,
    ),
    LabellingFunction(
        "endless words",
        lambda words: (words.size > 30) & ~words.has(OTHER_LETTER),
        good=0.02,
        junk=0.3,
    ),
)


def apply_labelling_functions(
    words: WordFeatures, labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return the label matrix, with one row per text and one column per labelling function."""
    votes = np.full((len(words.words.counts), len(labellers)), ABSTAIN, np.int8)
    for col_idx, labeller in enumerate(labellers):
        junk_score = (words.mean(labeller.trait(words)) - labeller.good) / (
            labeller.junk - labeller.good
        )
        has_min_words = words.words.counts >= labeller.min_words
        votes[has_min_words & (junk_score <= 0), col_idx] = GOOD
        votes[has_min_words & (junk_score >= 1), col_idx] = JUNK
    return votes
