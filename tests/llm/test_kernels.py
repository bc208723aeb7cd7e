"""Test the executor-side array kernels against pure Python reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from morrowatt.llm import hashing
from morrowatt.llm.components import find_local_roots
from morrowatt.llm.minhash import LshBanding, character_shingles
from morrowatt.llm.overlaps import (
    exact_threshold,
    overlap_matrix,
    find_similar_pairs_in_groups,
)
from morrowatt.llm.quality_rules import REPORTED_STATISTICS, compute_text_statistics
from morrowatt.llm.ragged import Ragged, group_by
from morrowatt.llm.secret_scan import window_entropies
from tests.llm import brute_force
from tests.llm.corpus import replace_random_words, random_words

fast_settings = settings(deadline=None, max_examples=150, database=None)
TEXT_FRAGMENTS = [
    "a",
    "b",
    "a ",
    "b ",
    "é",
    "𝒳",
    "\0",
    "#",
    " ",
    "abcdefgh",
    " ",
    "\t",
    "\n",
    "\x0b",
    "\r",
    "\x1c",
]
batches = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join),
    max_size=6,
)


@fast_settings
@given(batches)
def test_words_map_one_to_one_to_hashes(texts):
    hashes = hashing.split_words(pa.array(["cut off", *texts], pa.string())[1:]).hashes
    words = [brute_force.words(text) for text in texts]
    assert list(hashes.sizes) == list(map(len, words))
    pairs = set(zip((word for doc_words in words for word in doc_words), hashes.values))
    assert len(pairs) == len({word for word, _ in pairs}) == len(set(hashes.values))


@fast_settings
@given(batches, st.integers(1, 5))
def test_word_shingle_overlaps_match_brute_force(texts, width):
    sets = hashing.shingle_sets(
        hashing.split_words(pa.array(texts, pa.string())).hashes, width
    )
    expected = [brute_force.shingles(brute_force.words(text), width) for text in texts]
    assert overlap_matrix(sets, sets).tolist() == [
        [len(a & b) for b in expected] for a in expected
    ]


@fast_settings
@given(
    st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)),
    st.sampled_from(["uint64", "int64", "int32"]),
)
def test_group_by_distinguishes_keys_differing_only_in_low_bits(numbers, dtype):
    keys = np.array(numbers, np.uint64).astype(dtype)
    distinct_keys, positions = group_by(keys, np.arange(len(keys)))
    assert distinct_keys.dtype == dtype and distinct_keys.tolist() == sorted(
        set(keys.tolist())
    )
    assert [row.tolist() for row in positions] == [
        np.flatnonzero(keys == key).tolist() for key in distinct_keys
    ]


def test_overlaps_handle_sets_spanning_multiple_matrix_blocks():
    left = Ragged.ranges(np.array([0, 9000]), np.array([10_000, 3000]))
    right = Ragged.ranges(np.array([5000, 50_000, 0]), np.array([20_000, 1, 0]))
    assert overlap_matrix(left, right).tolist() == [[5000, 0, 0], [3000, 0, 0]]
    sets = Ragged.ranges(np.array([0, 0, 0]), np.array([12_000, 9000, 16_001]))
    pairs = find_similar_pairs_in_groups(
        Ragged(sets.values << 8, sets.offsets), np.array([0, 3]), exact_threshold(0.75)
    )
    assert [(a, b) for a, b in pairs.T.tolist() if a < b] == [(0, 1)]


@fast_settings
@given(batches)
def test_text_statistics_match_brute_force(texts):
    statistics = compute_text_statistics(pa.array(texts, pa.string()))
    assert list(zip(*(statistics[name] for name in REPORTED_STATISTICS))) == list(
        map(brute_force.base_statistics, texts)
    )


@fast_settings
@given(batches, st.integers(1, 300))
def test_chunks_contain_every_text_once_in_order(texts, chunk_size):
    assert [
        text
        for chunk in hashing.iter_chunks(pa.array(texts, pa.string()), chunk_size)
        for text in chunk.to_pylist()
    ] == texts


@fast_settings
@given(st.text("abc019", min_size=8, max_size=80), st.integers(1, 8))
def test_rolling_entropy_matches_brute_force(text, window_size):
    expected = [
        brute_force.entropy(window)
        for window in brute_force.sliding_windows(text, window_size)
    ]
    assert window_entropies(
        np.frombuffer(text.encode(), np.uint8), window_size
    ) == pytest.approx(expected, abs=1e-9)


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_union_find_returns_smallest_reachable_node(edges):
    adjacency = {
        node: {neighbour for edge in edges if node in edge for neighbour in edge}
        for node in range(20)
    }
    roots = find_local_roots(20, *np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == brute_force.find_connected_components(adjacency)


@fast_settings
@given(
    st.lists(st.text("ab é𝒳\0", min_size=1, max_size=12).filter(str.strip), max_size=5)
)
def test_character_shingle_overlaps_match_brute_force(lines):
    sets = character_shingles(lines, 5).distinct()
    expected = [brute_force.shingles(line.strip()) for line in lines]
    assert overlap_matrix(sets, sets).tolist() == [
        [len(a & b) for b in expected] for a in expected
    ]


@fast_settings
@given(
    st.lists(
        st.lists(st.text("ab", min_size=1, max_size=9), min_size=1, max_size=5),
        min_size=1,
        max_size=4,
    )
)
def test_similar_lines_are_matched_only_within_groups(groups):
    lines = Ragged.of_sizes(np.concatenate(groups), list(map(len, groups)))
    pairs = find_similar_pairs_in_groups(
        character_shingles(lines.values, 3), lines.offsets, exact_threshold(0.75)
    )
    adjacency = brute_force.build_similarity_graph(
        {
            index: brute_force.shingles(line, 3)
            for index, line in enumerate(lines.values)
        }
    )
    expected = {
        (a, b)
        for a in adjacency
        for b in adjacency[a]
        if lines.owners[a] == lines.owners[b]
    }
    assert {(a, b) for a, b in pairs.T.tolist() if a != b} == expected


@pytest.mark.parametrize("n_words", [12, 30, 150])
def test_lsh_banding_has_high_recall_just_above_threshold(n_words):
    rng, pairs = random.Random(n_words), []
    while len(pairs) < 500:
        words = random_words(rng, n_words)
        pair = " ".join(words), replace_random_words(
            rng, words, rng.randint(n_words // 12, n_words // 7)
        )
        a, b = map(brute_force.shingles, pair)
        if 0.75 <= len(a & b) / len(a | b) < 0.8:
            pairs.append(pair)
    left, right = (LshBanding().keys(texts, 5) for texts in zip(*pairs))
    assert (left == right).any(axis=1).mean() >= 0.99
    assert (left == np.roll(right, 1, axis=0)).any(axis=1).mean() <= 0.01
