"""Brute-force reference implementations of the corpus operators."""

import re
from collections import defaultdict
from itertools import combinations

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def deduplicate_substrings(rows, window_size):
    """Yield each row's words, dropping those in any window that also occurs in a document with a smaller ID."""

    def sliding_windows(text):
        tokens = words(text)
        return [
            tuple(tokens[start : start + window_size])
            for start in range(len(tokens) - window_size + 1)
        ]

    min_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_id_by_window.update(dict.fromkeys(sliding_windows(text), doc_id))
    for doc_id, text in rows:
        starts = [
            start
            for start, window in enumerate(sliding_windows(text))
            if doc_id is not None and min_id_by_window[window] < doc_id
        ]
        removed = {
            index for start in starts for index in range(start, start + window_size)
        }
        yield [word for index, word in enumerate(words(text)) if index not in removed]


def near_duplicates(rows, shingle_words, min_percent=80):
    """Return each row's ID, shingle count, minimum ID in its connected component and whether the two IDs match."""

    def build_shingles(text):
        tokens = words(ascii_lower(text))
        starts = range(max(len(tokens) - shingle_words + 1, 1) if tokens else 0)
        return {" ".join(tokens[start : start + shingle_words]) for start in starts}

    shingle_sets = [build_shingles(text) for _, text in rows]
    components = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if (
            components[i] != components[j]
            and 100 * min_size >= min_percent * max_size > 0
        ):
            overlap = len(shingle_sets[i] & shingle_sets[j])
            if 100 * overlap >= min_percent * (min_size + max_size - overlap):
                old_component = components[j]
                components = [
                    components[i] if component == old_component else component
                    for component in components
                ]

    ids_by_component = defaultdict(list)
    for (doc_id, _), component in zip(rows, components):
        ids_by_component[component] += [] if doc_id is None else [doc_id]
    min_ids = [
        min(ids_by_component[component], default=None) for component in components
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def optimal_bin_count(lengths, capacity, loads=()):
    """Return the minimum number of bins, found by exhaustive search."""
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        optimal_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def best_fit_loads(lengths, capacity):
    """Return the sorted bin loads from best-fit decreasing, placing one piece at a time."""
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)
