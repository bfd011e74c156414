"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_text_stats(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines, and words covered by repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for pos in range(start, start + 8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_duplicate_positions(
    sequences: list[tuple], window_size: int, within_document: bool
) -> list[set[int]]:
    """For each (id, sequence) pair, return the positions covered by a window that duplicates an earlier one."""
    windows = [
        (
            row_index,
            start,
            sequence[start : start + window_size],
            (doc_id, start if within_document else 0),
        )
        for row_index, (doc_id, sequence) in enumerate(sequences)
        if doc_id is not None
        for start in range(len(sequence) - window_size + 1)
    ]
    first_occurrences: dict = {}
    for _, _, content, occurrence in windows:
        first_occurrences[content] = min(
            occurrence, first_occurrences.get(content, occurrence)
        )
    duplicate_positions = [set() for _ in sequences]
    for row_index, start, content, occurrence in windows:
        if first_occurrences[content] < occurrence:
            duplicate_positions[row_index].update(range(start, start + window_size))
    return duplicate_positions


def spans(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    tokens = words((text or "").encode().lower().decode())
    return (
        {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(1, len(tokens) - shingle_size + 1))
        }
        if tokens
        else set()
    )


def find_connected_components(
    texts: list[tuple], shingle_size: int, threshold: Fraction
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using all-pairs Jaccard similarity."""
    shingle_sets = [
        (doc_id, shingles(text, shingle_size))
        for doc_id, text in texts
        if doc_id is not None
    ]
    components = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets, 2
    ):
        min_size, max_size = sorted((len(left_shingles), len(right_shingles)))
        if (
            min_size
            and min_size * threshold.denominator >= max_size * threshold.numerator
        ):
            if len(left_shingles & right_shingles) >= threshold * len(
                left_shingles | right_shingles
            ):
                merged = components[left_id] | components[right_id]
                components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}
