"""Pure-Python reference implementations of the corpus operators, for ``(doc_id, text)`` rows with unique ids."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations

Rows = list[tuple[int, str | None]]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def deduplicate_word_spans(rows: Rows, width: int) -> dict[int, list[str]]:
    """Return each document's words, excluding those in a window that also occurs in a document with a lower id."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        windows = sliding_windows(words(text), width)
        duplicate_positions = {
            pos
            for start, window in enumerate(windows)
            if window in seen
            for pos in range(start, start + width)
        }
        result[doc_id] = [
            word
            for pos, word in enumerate(words(text))
            if pos not in duplicate_positions
        ]
        seen.update(windows)
    return result


def shingles(items: Sequence, width: int = 5) -> set[tuple]:
    return set(sliding_windows(items, min(width, len(items)))) if items else set()


def build_similarity_graph(sets: dict, threshold_pct: int = 75) -> dict:
    """Map each key to the keys that meet the Jaccard threshold, comparing all pairs of overlapping sets."""
    inverted_index = defaultdict(list)
    for key, members in sets.items():
        for member in members:
            inverted_index[member].append(key)
    overlaps = Counter()
    for keys, count in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(keys, 2):
            overlaps[pair] += count
    graph = {key: set() for key in sets}
    for (a, b), overlap in overlaps.items():
        if 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap):
            graph[a].add(b)
            graph[b].add(a)
    return graph


def find_connected_components(graph: dict) -> dict:
    component_ids = {}
    for start in sorted(graph):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += graph[node]
    return component_ids


def cluster_by_jaccard(rows: Rows, threshold_pct: int = 75) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each document."""
    shingle_sets = {
        doc_id: shingles([word.encode().lower() for word in words(text)])
        for doc_id, text in rows
    }
    graph = build_similarity_graph(shingle_sets, threshold_pct)
    component_ids = find_connected_components(graph)
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id], len(graph[doc_id]))
        for doc_id in sorted(shingle_sets)
    ]


def deduplicate_lines(rows: Rows, width: int) -> list[tuple[int, str]]:
    lines = {
        line for _, text in rows for line in (text or "").split("\n") if words(line)
    }
    component_ids = find_connected_components(
        build_similarity_graph(
            {line: shingles(line.strip(" \t\v\f\r"), width) for line in lines}
        )
    )
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in (text or "").split("\n"):
            if not words(line) or component_ids[line] not in seen:
                retained_lines.append(line)
                seen.add(component_ids.get(line))
        result.append((doc_id, "\n".join(retained_lines)))
    return result


def base_statistics(text: str | None) -> tuple[int, ...]:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` for the text."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    window_counts = Counter(sliding_windows(tokens, 5))
    repeated_positions = {
        start + k
        for start, window in enumerate(sliding_windows(tokens, 5))
        if window_counts[window] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def known_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(items: Sequence) -> float:
    return -sum(
        count / len(items) * math.log2(count / len(items))
        for count in Counter(items).values()
    )
