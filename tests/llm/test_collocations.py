import random
import re
import string
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from morrowatt.llm.collocations import CollocationMiner, top_n_per_language
from morrowatt.llm.hat_trie import Node
from morrowatt.llm.phrase_counts import PhraseCounter, _Spiller
from morrowatt.llm.phrase_runs import Paths
from tests.llm.corpus import create_documents_df, random_words
from tests.support import create_df, collect_sorted_rows

TEXTS_SCHEMA = "lang string, text string"
COLUMNS = "lang", "rank", "phrase", "a", "l", "r", "n", "score"
SMALL_LIMITS = {
    "container_paths": 64,
    "trie_paths": 500,
    "partition_paths": 2000,
    "fan_out": 3,
}


def reference_counts(rows: list[tuple], min_count: int) -> dict[tuple, int]:
    counts = Counter()
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(lowercase_table)
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + 4, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return {
        key: count for key, count in counts.items() if count >= min_count or not key[1]
    }


def reference_ranking(counts: dict[tuple, int], top_n: int) -> list[tuple]:
    subsumed_phrases, scored = set(), []
    for (lang, words), count in counts.items():
        subphrases = {
            words[start:end]
            for start in range(len(words))
            for end in range(start + 2, len(words) + 1)
        } - {words}
        subsumed_phrases |= {
            (lang, subphrase)
            for subphrase in subphrases
            if 100 * count >= 80 * counts[lang, subphrase]
        }
    for (lang, words), phrase_count in counts.items():
        if len(words) > 1 and (lang, words) not in subsumed_phrases:
            splits = [
                (k, counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (2_000_000 * phrase_count // (left + right), k, left, right)
                for k, left, right in splits
            )
            scored.append(
                (
                    lang,
                    " ".join(words),
                    phrase_count,
                    left,
                    right,
                    counts[lang, ()],
                    score,
                )
            )
    scored.sort(key=lambda row: (row[0], -row[-1], -row[2], row[1].encode()))
    ranked = (enumerate(rows, 1) for _, rows in groupby(scored, lambda row: row[0]))
    return [
        (row[0], rank, *row[1:])
        for rows in ranked
        for rank, row in rows
        if rank <= top_n
    ]


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(13)
    terms = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "\U0001f642",
        "￮",
        "x\0",
        "x",
        "new york",
        "san luis obispo county",
        "en",
    ]
    separators = [" "] * 12 + [*"\t.,;:!?\n\v\f\r\xa0", "  "]

    def random_text(n_terms: int) -> str:
        return "".join(
            rng.choice(terms) + rng.choice(separators) for _ in range(n_terms)
        ).rstrip(rng.choice(" x"))

    rows = [
        (
            rng.choice(["en", "en", "fr", "und", None, ""]),
            random_text(rng.randint(0, 40)),
        )
        for _ in range(600)
    ]
    return [
        *rows,
        *rows[:30],
        ("en", random_text(20_000)),
        ("de", "la " * 500),
        ("es", None),
        ("es", ""),
        ("it", "solo"),
    ]


@pytest.mark.parametrize("capacity", [1, 7, 1000])
def test_trie_preserves_counts_across_bursts_and_evictions(capacity):
    rng = np.random.default_rng(capacity)
    trie = Node(3, capacity)
    expected = Counter()
    actual = Counter()

    def evict() -> None:
        paths, counts = trie.evict_largest()
        assert len(set(map(tuple, paths.T))) == len(counts)
        actual.update(dict(zip(map(tuple, paths.T), counts)))

    for step in range(8):
        paths = np.minimum(rng.zipf(1.6, (3, 400)), 10**6).astype(np.int32)
        trie.add(paths, np.full(400, 3))
        expected.update(3 * list(map(tuple, paths.T)))
        if step == 3:
            assert trie.size == len(expected)
            evict()
    while trie.size:
        evict()
    assert actual == expected


@pytest.mark.parametrize("settings", [{}, SMALL_LIMITS])
def test_counts_and_ranks_match_reference(spark, settings):
    rows = make_edge_case_rows()
    miner = CollocationMiner(PhraseCounter(min_count=4, **settings))
    counts_df = miner.counter.count(create_documents_df(spark, rows, TEXTS_SCHEMA))
    expected = reference_counts(rows, 4)
    assert collect_sorted_rows(counts_df) == sorted(
        (lang, " ".join(words), len(words), n) for (lang, words), n in expected.items()
    )
    assert collect_sorted_rows(
        top_n_per_language(miner.score(counts_df), 150), *COLUMNS
    ) == reference_ranking(expected, 150)


def test_paths_with_skewed_prefix_are_balanced_across_partitions(spark):
    rng = random.Random(3)
    counter = PhraseCounter(partition_paths=2000)
    texts = [
        ". ".join(f"read more {word}" for word in random_words(rng, 100))
        for _ in range(200)
    ]
    layout = counter._layout(
        create_documents_df(spark, [("en", text) for text in texts], TEXTS_SCHEMA)
    )
    batch = pa.record_batch({"lang": ["en"] * len(texts), "text": texts})
    (subtree,) = _Spiller(
        4, counter.container_paths, counter.trie_paths, layout, 1
    ).subtrees([batch])
    partition_sizes = [
        len(Paths.unpacked(run).counts)
        for run in layout.cut(subtree.as_run(), 1, 0)["run"].to_pylist()
    ]
    assert len(partition_sizes) == 30 and max(partition_sizes) < 1.5 * np.mean(
        partition_sizes
    )


def test_scoring_is_exact_beyond_64_bits_and_breaks_ties_by_first_split(spark):
    large_count = 2**62
    counts = {
        "": 2 * large_count - 1,
        "a": large_count + 5,
        "b": large_count + 7,
        "c": large_count - 1,
        "a b": large_count,
        "b c": large_count - 9,
        "a b c": large_count // 2,
    }
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    scored_df = CollocationMiner().score(
        create_df(spark, rows, "lang string, phrase string, n_words int, count long")
    )
    expected = reference_ranking(
        {("en", tuple(phrase.split())): count for phrase, count in counts.items()}, 9
    )
    assert collect_sorted_rows(top_n_per_language(scored_df, 9), *COLUMNS) == expected
    assert expected[-1][2:6] == (
        "a b c",
        large_count // 2,
        large_count + 5,
        large_count - 9,
    )


def test_handles_extra_columns_and_inputs_without_words(spark):
    docs_df = create_documents_df(
        spark,
        [(None, "salt lake", None, "x", 1)] * 30,
        f"{TEXTS_SCHEMA}, doc_id long, phrase string, count int",
    )
    assert collect_sorted_rows(CollocationMiner().mine(docs_df)) == [
        ("und", "salt lake", 30, 30, 30, 60, 1_000_000)
    ]
    for no_words_df in (
        docs_df.limit(0),
        create_documents_df(spark, [("en", None), (None, " . ")], TEXTS_SCHEMA),
    ):
        assert (
            collect_sorted_rows(
                top_n_per_language(CollocationMiner().mine(no_words_df), 5), *COLUMNS
            )
            == []
        )
