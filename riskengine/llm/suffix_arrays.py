"""Suffix arrays via SA-IS (Nong, Zhang and Chan, 2009) and permuted longest common prefix (PLCP) arrays."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskengine.llm.texts import expand_group_indices, run_start_mask

_EMPTY_SLOT = -1

# Below this many consecutive filled slots, a plain loop is faster than a vectorized NumPy step.
_SHORT_RUN_LENGTH = 64


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of `data`, in lexicographic order of the suffixes."""
    return _sais(np.append(data.astype(np.uint16) + 1, np.uint16(0)))[1:]


def build_plcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the preceding one in `suffix_array`.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position
    (Kärkkäinen, Manzini and Puglisi, 2009). Only the remaining (irreducible) values are
    computed by direct comparison, in doubling strides.
    """
    size = len(data)
    phi = np.full(size, size)
    phi[suffix_array[1:]] = suffix_array[:-1]
    prev_byte = np.concatenate([np.full(1, -1, np.int16), data])
    irreducible = np.flatnonzero((prev_byte[:size] != prev_byte[phi]) | (phi == size))
    suffixes = irreducible
    prev_suffixes = phi[irreducible]
    max_lcp = size - np.maximum(suffixes, prev_suffixes)
    lcp = np.zeros(len(suffixes), np.int64)
    padded = np.pad(data, (0, size + 8))
    active, stride = np.flatnonzero(max_lcp), 8
    while len(active):
        windows = sliding_window_view(padded, stride)
        matched = lcp[active]
        mismatches = (
            windows[suffixes[active] + matched]
            != windows[prev_suffixes[active] + matched]
        )
        has_mismatch = mismatches.any(axis=1)
        lcp[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch & (lcp[active] < max_lcp[active])]
        stride *= 2
    match_end = suffixes + np.minimum(lcp, max_lcp)
    return np.repeat(match_end, np.diff(suffixes, append=size)) - np.arange(size)


def _sais(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of `symbols`, which must end with a unique 0 sentinel."""
    counts = np.bincount(symbols)
    if counts.max() == 1:
        suffix_array = np.empty(len(symbols), np.int64)
        suffix_array[np.cumsum(counts)[symbols] - 1] = np.arange(len(symbols))
        return suffix_array
    # A suffix is S-type if it sorts before the next one; a run of equal symbols takes the type of its last.
    run_ends = np.flatnonzero(symbols[1:] != symbols[:-1])
    is_s_run = symbols[run_ends] < symbols[run_ends + 1]
    is_s_type = np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1

    lms_index = np.full(len(symbols), -1, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    substring_order = lms_index[
        _induced_sort(symbols, counts, is_s_type, lms_positions)
    ]
    reduced_string = _rank_lms_substrings(
        symbols, lms_positions, substring_order[substring_order >= 0]
    )
    return _induced_sort(
        symbols, counts, is_s_type, lms_positions[_sais(reduced_string)]
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS (leftmost S-type) substring; equal substrings share a rank."""
    starts = lms_positions[order]
    sizes = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    is_new = run_start_mask(sizes)
    candidates = np.flatnonzero(~is_new)
    pair_idx, offsets = expand_group_indices(sizes[candidates])
    mismatches = (
        symbols[starts[candidates][pair_idx] + offsets]
        != symbols[starts[candidates - 1][pair_idx] + offsets]
    )
    is_new[candidates[pair_idx[mismatches]]] = True
    ranks = np.cumsum(is_new) - 1
    reduced_string = np.empty(len(order), np.min_scalar_type(ranks[-1]))
    reduced_string[order] = ranks
    return reduced_string


def _induced_sort(
    symbols: np.ndarray, counts: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the order of the LMS suffixes in `seeds`.

    A left-to-right pass fills each symbol's bucket from the head with L-type suffixes. A right-to-left
    pass then fills it from the tail with S-type suffixes, running the same scan on the reversed array.
    """
    size = len(symbols)
    bucket_ends = np.cumsum(counts)
    l_type_counts = np.bincount(symbols[~is_s_type], minlength=len(counts))
    sub_bucket_sizes = np.column_stack([l_type_counts, counts - l_type_counts]).ravel()
    is_l_slot = np.repeat(np.tile([True, False], len(counts)), sub_bucket_sizes)
    # Suffix 0 has no predecessor, so it is a safe placeholder for slots that a pass should skip.
    suffix_array = np.where(is_l_slot, _EMPTY_SLOT, 0)
    _insert_into_buckets(suffix_array[::-1], size - bucket_ends, symbols, seeds[::-1])
    _induce_pass(
        suffix_array, bucket_ends - counts, symbols, np.append(False, ~is_s_type[:-1])
    )
    suffix_array[~is_l_slot] = _EMPTY_SLOT
    suffix_array[0] = size - 1
    _induce_pass(
        suffix_array[::-1],
        size - bucket_ends,
        symbols,
        np.append(False, is_s_type[:-1]),
    )
    return suffix_array


def _induce_pass(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    symbols: np.ndarray,
    induce_mask: np.ndarray,
) -> None:
    """Scan the suffix array, inserting the predecessor of each suffix flagged in `induce_mask`.

    All slots before the next empty one are final, so they can be processed in one vectorized step.
    """
    slots, heads_view, symbols_view, mask_view = map(
        memoryview, (suffix_array, heads, symbols, induce_mask)
    )
    pos, lookahead = 0, _SHORT_RUN_LENGTH
    while pos < len(suffix_array):
        block = suffix_array[pos : pos + lookahead]
        min_idx = int(block.argmin())
        filled = block[:min_idx] if block[min_idx] == _EMPTY_SLOT else block
        if len(filled) >= _SHORT_RUN_LENGTH:
            _insert_into_buckets(
                suffix_array, heads, symbols, filled[induce_mask[filled]] - 1
            )
            pos = pos + len(filled)
            lookahead = 2 * len(filled)
            continue
        for suffix in slots[pos : pos + _SHORT_RUN_LENGTH]:
            if mask_view[suffix]:
                symbol = symbols_view[suffix - 1]
                slots[heads_view[symbol]] = suffix - 1
                heads_view[symbol] += 1
        pos = pos + _SHORT_RUN_LENGTH
        lookahead = 4 * _SHORT_RUN_LENGTH


def _insert_into_buckets(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    symbols: np.ndarray,
    suffixes: np.ndarray,
) -> None:
    """Insert each suffix, in order, into the next free slot of its first symbol's bucket."""
    keys = symbols[suffixes]
    order = keys.argsort(kind="stable")
    keys = keys[order]
    bounds = np.append(np.flatnonzero(run_start_mask(keys)), len(keys))
    buckets = keys[bounds[:-1]]
    sizes = bounds[1:] - bounds[:-1]
    suffix_array[
        (heads[buckets] - bounds[:-1]).repeat(sizes) + np.arange(len(keys))
    ] = suffixes[order]
    heads[buckets] += sizes
