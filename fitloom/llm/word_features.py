"""Executor-side feature extraction and counterfactual identity-term swaps for the toxicity classifier."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm.batches import build_binary_array, get_bytes_and_offsets
from fitloom.llm.identities import IDENTITY_TERMS

PREFIX_LENGTHS = range(3, 9)
SATURATION = 4
PUNCTUATION_TO_SPACE_TABLE = np.array(
    [32 if chr(code) in string.punctuation else code for code in range(256)], np.uint8
)
UNICODE_SPACES = "".join(
    char for char in map(chr, range(0x80, 0x3001)) if char.isspace()
)
UNICODE_PUNCTUATION = "«»„“”‚‘’…–—¡¿"
SENTENCE_END_PATTERN = r"[.!?\n]+"
SENTENCES_PER_BATCH = 4_096


class SparseFeatures(NamedTuple):
    """Feature counts in COO format: text indices (``owners``), ``vocabulary`` indices (``places``) and ``counts``."""

    owners: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array

    @property
    def values(self) -> np.ndarray:
        """The classifier inputs: counts clipped at ``SATURATION``."""
        return np.minimum(self.counts, SATURATION)


def extract_text_features(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> SparseFeatures:
    """Count lowercase words (marked by a trailing space) and prefixes. ``vocabulary`` defaults to all that occur."""
    data, offsets = get_bytes_and_offsets(
        pc.replace_substring_regex(
            texts, f"[{UNICODE_SPACES}{UNICODE_PUNCTUATION}]", " "
        )
    )
    tokens = pc.ascii_split_whitespace(
        build_binary_array(PUNCTUATION_TO_SPACE_TABLE[data], offsets, pa.string())
    )
    words = tokens.flatten().dictionary_encode()
    lowercase = pc.utf8_lower(words.dictionary)
    lengths = pc.utf8_length(lowercase)
    forms = {1: pc.binary_join_element_wise(lowercase, "", " ")}
    forms |= {
        size: pc.utf8_slice_codeunits(lowercase, 0, size) for size in PREFIX_LENGTHS
    }
    candidates = pa.concat_arrays(
        [
            pc.if_else(pc.less(lengths, min_len), None, form)
            for min_len, form in forms.items()
        ]
    )
    if vocabulary is None:
        vocabulary = candidates.drop_null().unique()
    word_features = (
        pc.index_in(candidates, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(forms), len(lowercase))
    )
    word_ids = words.indices.to_numpy()
    vocab_size = max(len(vocabulary), 1)
    in_vocab = (word_features >= 0).any(axis=0)[word_ids]
    feature_ids = word_features[:, word_ids[in_vocab]]
    text_ids = tokens.value_parent_indices().to_numpy()[in_vocab]
    flat_indices, counts = np.unique(
        (text_ids * vocab_size + feature_ids)[feature_ids >= 0], return_counts=True
    )
    return SparseFeatures(*np.divmod(flat_indices, vocab_size), counts, vocabulary)


class IdentitySwapper:
    """Swaps each identity term in ``groups`` for the others in its group. Terms must be single lowercase words.

    Counterfactual texts are never materialised. A swap only changes the features of its two terms, so ``vocabulary``
    is limited to the terms' features.
    """

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS):
        terms = [term for group in groups for term in group]
        features = extract_text_features(pa.array(terms))
        self.vocabulary = features.vocabulary
        self._features = _to_dense_matrix(features, np.arange(len(terms)))
        self._words = pc.index_in(
            [f"{term} " for term in terms], self.vocabulary
        ).to_numpy()
        self._others = [
            [terms.index(other) for other in group if other != term]
            for group in groups
            for term in group
        ]
        self._pattern = "|".join(terms)

    def penalty_matrix(self, texts: pa.Array) -> np.ndarray:
        """Return Q such that w'Qw is the sum over sentences of the mean squared logit change under swaps.

        A sentence has one counterfactual for each identity term it mentions and each other term in that group.
        """
        sentences = pc.split_pattern_regex(
            self._mentioning(texts), SENTENCE_END_PATTERN
        ).flatten()
        sentences = self._mentioning(sentences)
        penalty = np.zeros((len(self.vocabulary),) * 2)
        for offset in range(0, len(sentences), SENTENCES_PER_BATCH):
            features = extract_text_features(
                sentences[offset : offset + SENTENCES_PER_BATCH], self.vocabulary
            )
            counts = _to_dense_matrix(features, np.unique(features.owners))
            mentions = counts[:, self._words]
            n_counterfactuals = (mentions > 0) @ [
                len(replacements) for replacements in self._others
            ]
            for term_id in np.flatnonzero(mentions.any(axis=0)):
                rows = np.flatnonzero(mentions[:, term_id])
                for swap_delta in (
                    self._features[self._others[term_id]] - self._features[term_id]
                ):
                    changed_cols = np.flatnonzero(swap_delta)
                    before = counts[np.ix_(rows, changed_cols)]
                    after = before + np.outer(
                        mentions[rows, term_id], swap_delta[changed_cols]
                    )
                    delta = np.minimum(after, SATURATION) - np.minimum(
                        before, SATURATION
                    )
                    penalty[np.ix_(changed_cols, changed_cols)] += (
                        delta.T / n_counterfactuals[rows]
                    ) @ delta
        return penalty

    def _mentioning(self, texts: pa.Array) -> pa.Array:
        return texts.filter(
            pc.match_substring_regex(texts, self._pattern, ignore_case=True)
        )


def _to_dense_matrix(features: SparseFeatures, text_ids: np.ndarray) -> np.ndarray:
    """Return a dense count matrix with one row per entry of ``text_ids``, which must be sorted ascending."""
    counts = np.zeros((len(text_ids), len(features.vocabulary)), np.int64)
    counts[text_ids.searchsorted(features.owners), features.places] = features.counts
    return counts
