"""Shingle sets, bottom-k sketches and pairwise comparison within a bounded group of texts."""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import comb

import numpy as np

from riskloom.llm.text import lowercase_words, hash_ngrams, hash_words, tally

_PADDING = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityRule:
    """The similarity threshold and sketch parameters for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is at least ``percent``. A sketch holds a set's ``sketch_size`` smallest hashes.
    ``miss_chance`` bounds the sketch filter's false-negative rate for a pair at the threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-7

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words at least 1."
            )
        if self.least_overlap < 1:
            raise ValueError(
                "The sketch is too small for this percent and miss_chance."
            )

    @cached_property
    def least_overlap(self) -> int:
        """The minimum overlap in a full union sketch for a pair to qualify for exact comparison."""
        size = self.sketch_size
        threshold = self.percent / 100
        probabilities = (
            comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size)
        )
        return sum(
            cumulative <= self.miss_chance
            for cumulative in itertools.accumulate(probabilities)
        )

    def shingles(self, text: str | None) -> np.ndarray:
        """Return the sorted distinct shingle hashes. A text shorter than a shingle yields one."""
        word_hashes = hash_words(lowercase_words(text))
        return tally(
            hash_ngrams(word_hashes, max(min(self.shingle_words, len(word_hashes)), 1))
        )[0]


def estimate_jaccard(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity per candidate as the shared fraction of the union's bottom k."""
    merged = np.sort(
        np.hstack([np.broadcast_to(sketch, candidates.shape), candidates]), axis=1
    )
    is_valid = merged != _PADDING
    is_duplicate = np.zeros_like(is_valid)
    is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
    in_bottom_k = is_valid & (np.cumsum(~is_duplicate, axis=1) <= len(sketch))
    return (in_bottom_k & is_duplicate).sum(axis=1) / (in_bottom_k & ~is_duplicate).sum(
        axis=1
    )


def link_texts(
    labels: Sequence[int], texts: Sequence[str], rule: SimilarityRule
) -> Iterator[tuple[int, int]]:
    """Merge the labels of similar texts and yield (label, smallest label in its component) edges.

    Texts already in the same component are not compared, so a cluster of true near duplicates
    costs about one comparison per text.
    """
    shingle_sets = [rule.shingles(text) for text in texts]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketches = np.full((len(shingle_sets), rule.sketch_size), _PADDING)
    for sketch, shingles in zip(sketches, shingle_sets):
        sketch[: len(shingles)] = shingles[: rule.sketch_size]

    roots = np.array(labels)
    for i in np.flatnonzero(sizes[:-1]):
        size_compatible = 100 * np.minimum(
            sizes, sizes[i]
        ) >= rule.percent * np.maximum(sizes, sizes[i])
        candidates = (
            i + 1 + np.flatnonzero((size_compatible & (roots != roots[i]))[i + 1 :])
        )
        estimates = estimate_jaccard(sketches[i], sketches[candidates])
        candidates = candidates[estimates >= rule.least_overlap / rule.sketch_size]
        if candidates.size:
            overlaps = _intersection_sizes(
                shingle_sets[i], [shingle_sets[j] for j in candidates]
            )
            matches = candidates[
                100 * overlaps
                >= rule.percent * (sizes[i] + sizes[candidates] - overlaps)
            ]
            roots_to_merge = roots[np.append(matches, i)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    yield from {
        (label, root) for label, root in zip(labels, roots.tolist()) if label != root
    }


def _intersection_sizes(
    shingles: np.ndarray, candidates: Sequence[np.ndarray]
) -> np.ndarray:
    candidate_shingles = np.concatenate(candidates)
    is_shared = (
        shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
        == candidate_shingles
    )
    offsets = np.cumsum([0, *map(len, candidates[:-1])])
    return np.add.reduceat(is_shared, offsets, dtype=np.int64)
