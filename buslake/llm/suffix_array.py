"""Vectorized difference-cover (DC3) suffix array construction for a single shard.

See Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction" (2006).
"""

import numpy as np


def _build_sort_keys(*columns: np.ndarray) -> np.ndarray:
    """Pack non-negative columns into one integer key per row, preserving lexicographic order."""
    keys = columns[0]
    for column in columns[1:]:
        base = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + column
    return keys


def _sort_sample(text: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 mod 3 by ranking their triples, recursing on ties."""
    # End the mod-1 ranks with a padded triple so comparisons do not run into the mod-2 ranks.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = _build_sort_keys(text[:-2], text[1:-1], text[2:])[sample]
    order = np.argsort(triples)
    ranks = np.empty_like(sample)
    ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if ranks[order[-1]] < len(sample):
        order = build_suffix_array(ranks)
    return sample[order]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of the non-negative `symbols` in lexicographic order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(3, np.int64)])
    sample = _sort_sample(text, size)
    sample = sample[sample < size]
    rank = np.zeros_like(text)
    rank[sample] = np.arange(1, len(sample) + 1)

    # {1, 2} is a difference cover modulo 3: any two suffixes reach sample positions after the same
    # shift of at most two, so they can be compared using that many symbols and one rank.
    pair_keys = _build_sort_keys(text[:-1], rank[1:])
    triple_keys = _build_sort_keys(text[:-2], text[1:-1], rank[2:])
    non_sample = 3 * np.argsort(pair_keys[:size:3])
    is_mod1 = sample % 3 == 1
    merge_indices = np.arange(len(non_sample))
    merge_indices += np.searchsorted(pair_keys[sample[is_mod1]], pair_keys[non_sample])
    merge_indices += np.searchsorted(
        triple_keys[sample[~is_mod1]], triple_keys[non_sample]
    )

    merged = np.full(size, -1)
    merged[merge_indices] = non_sample
    merged[merged < 0] = sample
    return merged
