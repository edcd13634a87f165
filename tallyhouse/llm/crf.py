"""A linear-chain conditional random field (CRF) for word-level language identification.

Each word's features are its character n-grams, prefixes, suffixes, script and lexicon entry.
Learned transition weights favour the same label for adjacent words, so a word that occurs in
several languages is disambiguated by its context.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    byte_view,
    mix64,
    concat_ranges,
)

HASH_BITS = 17
NGRAM_LENGTH = 3
AFFIX_LENGTH = 4
# Mean number of words between language switches in the training text, and words per sequence.
_RUN_WORDS = 24
_SEQUENCE_WORDS = 32
_STEP_WORDS = 4_096
_MIN_STEPS = 30
_LEARNING_RATE = 0.15


class Features(NamedTuple):
    """Feature indices (rows of the weight matrix) for a batch of words."""

    per_letter: list[np.ndarray]
    per_word: list[np.ndarray]
    n_letters: np.ndarray
    has_letter: np.ndarray
    """Mask of words that contain a letter. Other words have no features and favour no language."""


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with one weight column per language. Rows: hashed features, unknown word, lexicon."""

    languages: tuple[str, ...]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(
        self, words: pa.Array, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's language probabilities given its sequence, and a has-letter mask."""
        encoded = words.dictionary_encode()
        features = self._features(encoded.dictionary)
        word_ids = encoded.indices.to_numpy()
        potentials = self._potentials(features).take(word_ids, axis=0)
        probs, _ = forward_backward(potentials, lengths, np.exp(self.transitions))
        return probs, features.has_letter[word_ids]

    @classmethod
    def fit(
        cls,
        languages: tuple[str, ...],
        words: pa.Array,
        labels: np.ndarray,
        epochs: int = 2,
    ) -> LanguageModel:
        """Maximize the likelihood of ``labels`` with Adagrad. ``words`` must be in document order.

        Labelled documents are monolingual, so their words are split into runs and shuffled into
        synthetic code-switched text, from which the transition weights are learned.
        """
        word_hashes, counts = np.unique(
            _hash_words(*_extract_letters(words)[:2]), return_counts=True
        )
        lexicon = word_hashes[counts > 1]
        n_languages = len(languages)
        weights = np.zeros((2**HASH_BITS + 1 + len(lexicon), n_languages), np.float32)
        model = cls(
            languages,
            lexicon,
            weights,
            np.zeros((n_languages, n_languages), np.float32),
        )
        accumulators = [np.ones_like(model.weights), np.ones_like(model.transitions)]
        rng = np.random.default_rng(0)
        n_batches = -(-len(words) // _STEP_WORDS)
        for _ in range(max(epochs, _MIN_STEPS // n_batches) if n_batches else 0):
            run_ids = np.cumsum(rng.random(len(words)) < 1 / _RUN_WORDS)
            order = np.argsort(rng.permutation(run_ids[-1] + 1)[run_ids], kind="stable")
            for batch in np.array_split(order, n_batches):
                model._step(words.take(batch), labels[batch], *accumulators)
        return model

    def _step(
        self,
        words: pa.Array,
        labels: np.ndarray,
        weight_acc: np.ndarray,
        transition_acc: np.ndarray,
    ) -> None:
        """Apply one Adagrad update. The gradient is expected minus observed feature counts."""
        features = self._features(words)
        seq_ids = np.arange(len(labels)) // _SEQUENCE_WORDS
        probs, transition_grad = forward_backward(
            self._potentials(features),
            np.bincount(seq_ids),
            np.exp(self.transitions),
            True,
        )
        pair_starts = np.flatnonzero(seq_ids[1:] == seq_ids[:-1])
        np.subtract.at(
            transition_grad, (labels[pair_starts], labels[pair_starts + 1]), 1
        )
        transition_acc += transition_grad**2
        self.transitions[:] -= (
            4 * _LEARNING_RATE * transition_grad / np.sqrt(transition_acc)
        )

        probs[np.arange(len(labels)), labels] -= 1
        valid_idx = np.flatnonzero(features.has_letter)
        word_idx = [np.repeat(valid_idx, features.n_letters)] * len(features.per_letter)
        word_idx = np.concatenate(word_idx + [valid_idx] * len(features.per_word))
        feature_ids, inverse = np.unique(
            np.concatenate(features.per_letter + features.per_word), return_inverse=True
        )
        gradient = np.stack(
            [np.bincount(inverse, errors[word_idx]) for errors in probs.T], axis=1
        )
        weight_acc[feature_ids] += gradient**2
        self.weights[feature_ids] -= (
            _LEARNING_RATE * gradient / np.sqrt(weight_acc[feature_ids])
        )

    def _features(self, words: pa.Array) -> Features:
        letters, n_letters, has_letter = _extract_letters(words)
        offsets = lengths_to_offsets(n_letters)
        starts, ends = offsets[:-1], offsets[1:]
        padded = np.pad(letters, (0, AFFIX_LENGTH))
        remaining = np.repeat(ends, n_letters) - np.arange(len(letters))

        per_letter, ngram_hash = [], np.uint64(1)
        for i in range(NGRAM_LENGTH):
            ngram_hash = (
                ngram_hash + padded[i : i + len(letters)] * (remaining > i)
            ) * GOLDEN_GAMMA
            per_letter.append(_hash_to_feature_index(ngram_hash))
        script = (letters[starts] >> 7) + (2 << 32)
        per_word = [_hash_to_feature_index(script * GOLDEN_GAMMA)]
        prefix = 3 << 32
        suffix = 4 << 32
        for i in range(AFFIX_LENGTH):
            prefix = (prefix + padded[starts + i] * (n_letters > i)) * GOLDEN_GAMMA
            suffix = (suffix + padded[ends - 1 - i] * (n_letters > i)) * GOLDEN_GAMMA
            per_word += [_hash_to_feature_index(prefix), _hash_to_feature_index(suffix)]

        word_hashes = _hash_words(letters, n_letters)
        lexicon_idx = np.searchsorted(self.lexicon, word_hashes)
        is_known = np.pad(self.lexicon, (0, 1))[lexicon_idx] == word_hashes
        per_word.append(2**HASH_BITS + (lexicon_idx + 1) * is_known)
        return Features(per_letter, per_word, n_letters, has_letter)

    def _potentials(self, features: Features) -> np.ndarray:
        letter_scores = sum(
            self.weights.take(ids, axis=0) for ids in features.per_letter
        )
        scores = np.add.reduceat(
            letter_scores, lengths_to_offsets(features.n_letters)[:-1], axis=0
        )
        scores += sum(self.weights.take(ids, axis=0) for ids in features.per_word)
        potentials = np.ones(
            (len(features.has_letter), len(self.languages)), np.float32
        )
        scores -= scores.max(axis=1, keepdims=True)
        potentials[features.has_letter] = np.exp(scores.clip(min=-30))
        return potentials


def forward_backward(
    potentials: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    count_pairs: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute marginals for concatenated sequences and, optionally, expected transition counts.

    The computation is vectorized across sequences. Words are packed by position and then by
    descending sequence length, so each time step operates on one contiguous block.
    """
    position = concat_ranges(0, lengths)
    step_offsets = lengths_to_offsets(np.bincount(position))
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_idx = step_offsets[position] + np.repeat(rank, lengths)
    original_idx = np.empty_like(packed_idx)
    original_idx[packed_idx] = np.arange(len(packed_idx))
    emissions = potentials.take(original_idx, axis=0)

    def get_step_slices(step: int) -> tuple[slice, slice]:
        prev_start, start, end = step_offsets[step - 1 : step + 2].tolist()
        return slice(prev_start, prev_start + end - start), slice(start, end)

    ones = np.ones_like(transitions)
    steps = range(1, len(step_offsets) - 1)
    alpha = emissions.copy()
    beta = np.ones_like(emissions)
    pair_counts = np.zeros_like(transitions)
    for prev, curr in map(get_step_slices, steps):
        unnormalized = alpha[prev].dot(transitions) * emissions[curr]
        alpha[curr] = unnormalized / unnormalized.dot(ones)
    for prev, curr in map(get_step_slices, reversed(steps)):
        weighted_beta = beta[curr] * emissions[curr]
        unnormalized = weighted_beta.dot(transitions.T)
        beta[prev] = unnormalized / unnormalized.dot(ones)
        if count_pairs:
            pair_counts += (alpha[prev] / (alpha[prev] * unnormalized).dot(ones)).T.dot(
                weighted_beta
            )
    alpha *= beta
    return (alpha / alpha.dot(ones)).take(packed_idx, axis=0), pair_counts * transitions


def _extract_letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return letter and mark code points, their count per word, and a has-letter mask.

    Words without a letter are omitted from the first two arrays.
    """
    data, byte_offsets = byte_view(words)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    offsets = byte_offsets - np.searchsorted(
        np.flatnonzero((data & 0xC0) == 0x80), byte_offsets
    )
    distinct = np.flatnonzero(np.bincount(code_points))
    category_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    category_lookup[distinct] = [
        ord(unicodedata.category(chr(cp))[0]) for cp in distinct
    ]
    categories = category_lookup[code_points]
    has_letter = np.diff(lengths_to_offsets(categories == ord("L"))[offsets]) > 0
    mask = (categories == ord("L")) | (categories == ord("M")) & np.repeat(
        has_letter, np.diff(offsets)
    )
    n_letters = np.diff(lengths_to_offsets(mask)[offsets])[has_letter]
    return code_points[mask].astype(np.uint64), n_letters, has_letter


def _hash_words(letters: np.ndarray, n_letters: np.ndarray) -> np.ndarray:
    position_encoded = letters + (concat_ranges(1, n_letters).astype(np.uint64) << 32)
    return np.add.reduceat(mix64(position_encoded), lengths_to_offsets(n_letters)[:-1])


def _hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - HASH_BITS)).view(np.int64)
