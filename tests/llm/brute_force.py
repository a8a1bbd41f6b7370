"""Brute-force reference implementations that compute the expected output of each operator."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from tests.llm.corpora import Texts

NON_SPACE = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def words(text: str | None, pattern: str = NON_SPACE) -> tuple[str, ...]:
    return tuple(re.findall(pattern, lower(text)))


def sliding_windows(sequence: Sequence, width: int) -> list[Sequence]:
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def shingles(sequence: tuple[str, ...], width: int) -> set:
    return (
        set(sliding_windows(sequence, min(width, len(sequence)))) if sequence else set()
    )


def is_similar(left: set, right: set, threshold: Fraction) -> bool:
    overlap = len(left & right)
    return (
        overlap > 0
        and overlap * threshold.denominator
        >= (len(left) + len(right) - overlap) * threshold.numerator
    )


def near_duplicates(
    texts: Texts, width: int, threshold: str
) -> dict[int, tuple[int, int, bool]]:
    """Return ``(n_shingles, component_id, kept)`` for each document."""
    shingle_sets = {
        doc_id: shingles(words(text), width) for doc_id, text in texts.items()
    }
    min_similarity = Fraction(threshold)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id in itertools.combinations(shingle_sets, 2):
        if groups[left_id] is not groups[right_id] and is_similar(
            shingle_sets[left_id], shingle_sets[right_id], min_similarity
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    }


def compute_contamination(
    texts: Texts, items: Iterable[tuple], width: int = 13
) -> dict[int, tuple[int, int, list, bool]]:
    """Return ``(n_words, n_hit, item_ids, contaminated)`` for each document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in shingles(words(text, ALPHANUMERIC), width):
            item_ids_by_ngram[ngram].add(item_id)
    results = {}
    for doc_id, text in texts.items():
        doc_words = words(text, ALPHANUMERIC)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(doc_words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids.update(item_ids_by_ngram[ngram])
        results[doc_id] = (
            len(doc_words),
            len(hit_positions),
            sorted(map(str, item_ids - {None})),
            bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
        )
    return results


def deduplicate_lines(
    texts: Texts, threshold: str
) -> dict[int, tuple[str | None, int, list[int]]]:
    """Return ``(text, n_lines, removed_lines)`` for each document."""
    seen_word_sets = []
    results = {}
    min_similarity = Fraction(threshold)
    for doc_id, text in sorted(texts.items()):
        lines, removed_lines = (text or "").split("\n"), []
        for index, line in enumerate(lines):
            word_set = set(words(line))
            if any(
                is_similar(word_set, other, min_similarity) for other in seen_word_sets
            ):
                removed_lines.append(index)
            seen_word_sets.append(word_set)
        remaining_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_lines
        )
        results[doc_id] = (
            text and remaining_text,
            sum(bool(words(line)) for line in lines),
            removed_lines,
        )
    return results


def classify_url(
    url: str | None, rules: Iterable[tuple[str, str, str]]
) -> tuple[str, str, str | None, str]:
    """Return ``(host, path, rule, verdict)`` for the URL, using the longest matching rule."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, tail = host_and_path.partition("/")
    host, path = lower(host), slash + tail
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` for the text."""
    text = text or ""
    doc_words = tuple(re.findall(NON_SPACE, text))
    lines = [line for line in text.split("\n") if re.search(NON_SPACE, line)]
    ngram_counts = Counter(sliding_windows(doc_words, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(sliding_windows(doc_words, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def repeated_spans(
    texts: Texts, width: int
) -> dict[int, tuple[int, list[tuple[int, int]], bytes]]:
    """Return ``(n_bytes, removed, kept)`` for each document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        window for data in encoded.values() for window in sliding_windows(data, width)
    )
    results = {}
    for doc_id, data in encoded.items():
        removal_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, width)):
            if window_counts[window] > 1:
                removal_mask[start : start + width] = b"x" * width
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", removal_mask)],
            remaining_bytes,
        )
    return results
