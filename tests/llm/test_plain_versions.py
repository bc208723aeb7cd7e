"""Test the scoring, sampling and scanning operators against pure Python references. Toxic terms and keys are synthetic."""

import hashlib
import math
import random
import re
import string
import struct
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest
from morrowatt.llm.folding import fold_text
from morrowatt.llm.quality_classifier import (
    fit_quality_model,
    ngram_features,
    score_quality,
)
from morrowatt.llm.quality_rules import (
    apply_quality_rules,
    build_feature_matrix,
    fit_quality_trees,
    compute_text_statistics,
)
from morrowatt.llm.sharding import assign_shards
from morrowatt.llm.toxicity import Lexicon, score_toxicity
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    create_documents_df,
    random_low_quality_text,
    random_sentence,
)
from tests.support import create_arrow_table, create_df, collect_sorted_rows

# Names the training functions use for intermediate columns.
CONFLICTING_SCHEMA = "label string, word string, term string, x string, features string"


def spark_hash(*values: bytes | None) -> int:
    """Reproduce Spark's ``xxhash64``: hash each non-null value, using the previous hash as the seed."""
    state = 42
    for value in values:
        state = state if value is None else xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def pack_int(value: int) -> bytes:
    return struct.pack("<i", value)


def pack_long(value: int | None) -> bytes | None:
    return None if value is None else struct.pack("<q", value)


def hash_to_uniform(*values: bytes | None) -> float:
    return (spark_hash(*values) % 2**64 // 4096 + 0.5) / 2**52


def logistic(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


def run_job(spark, job, data_dir, rows, schema=DOCS_SCHEMA):
    pq.write_table(create_arrow_table(rows, schema), data_dir / "documents.parquet")
    return job(spark, str(data_dir))


@pytest.fixture(scope="module")
def graded(spark):
    """Build labelled documents with conflicting column names, including an empty text and a very long one ending in spam."""
    rng = random.Random(2)
    texts = [
        (
            random_low_quality_text(rng)
            if n % 4 == 0
            else random_sentence(rng, rng.randint(20, 80))
        )
        for n in range(79)
    ]
    texts += ["", f"{random_sentence(rng, 50_000)} {'WIN!! | ' * 25_000}"]
    docs = create_documents_df(
        spark,
        [(n, text, *"abcde") for n, text in enumerate(texts)],
        f"{DOCS_SCHEMA}, {CONFLICTING_SCHEMA}",
    )
    labels = [int(n % 4 > 0) for n in range(len(texts))]
    return texts, labels, docs, create_df(spark, list(enumerate(labels)), LABELS_SCHEMA)


def test_toxicity_matches_brute_force_term_search(spark):
    weights = {
        "zorx": 1.0,
        "zorx*": 0.5,
        "big zorx": 3.0,
        "qua*": 2.0,
        "quax lump": 1.5,
        "lump": 0.7,
    }
    exceptions = ["zorx fish", "sugar lump*", "big zorx lump"]
    rng = random.Random(1)
    vocabulary = "zorx Z0RX! zorxes big b1g qua quax qu lump 1ump lumps sugar fish, 455 and".split()
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 15))) for _ in range(500)
    ]

    def find_spans(phrase: str, words: list[str]) -> list[range]:
        pattern = fold_text(phrase).strip() + r"\S*" * phrase.endswith("*")
        n_words = len(phrase.split())
        starts = (
            start
            for start in range(len(words))
            if re.fullmatch(pattern, " ".join(words[start : start + n_words]))
        )
        return [range(start, start + n_words) for start in starts]

    def score_text(text: str) -> tuple:
        words = fold_text(text).split()
        top_term_by_start = {}
        exception_spans = [
            set(span) for phrase in exceptions for span in find_spans(phrase, words)
        ]
        for term in sorted(weights, key=weights.get):
            top_term_by_start |= {
                span[0]: term
                for span in find_spans(term, words)
                if not any(
                    set(span) <= exception_span for exception_span in exception_spans
                )
            }
        evidence = sum(map(weights.get, top_term_by_start.values())) / math.sqrt(
            len(words) or 1
        )
        return pytest.approx(evidence / (evidence + 0.4)), sorted(
            set(top_term_by_start.values())
        )

    scored_df = score_toxicity(
        create_documents_df(spark, enumerate(texts)), Lexicon(weights, exceptions, 0.4)
    )
    assert collect_sorted_rows(scored_df, "doc_id", "score", "terms") == [
        (n, *score_text(text)) for n, text in enumerate(texts)
    ]


def test_classifier_matches_scalar_ftrl_reference(graded):
    texts, labels, docs, labels_df = graded
    encoded = (ngram_features(pa.array([text]), 12) for text in texts)
    rows = [
        dict(zip(indices.values.tolist(), values.tolist()))
        for indices, values in encoded
    ]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i: int) -> float:
        return (
            0.0
            if abs(z[i]) <= 0.01
            else (math.copysign(0.01, z[i]) - z[i]) / (0.1 + math.sqrt(n[i]) + 0.01)
        )

    def predict(row: dict[int, float]) -> float:
        return logistic(sum(compute_weight(i) * value for i, value in row.items()))

    for doc_id in 3 * sorted(
        range(len(rows)), key=lambda doc_id: spark_hash(pack_long(doc_id))
    ):
        error = predict(rows[doc_id]) - labels[doc_id]
        for i, value in rows[doc_id].items():
            z[i] += error * value - (
                math.sqrt(n[i] + (error * value) ** 2) - math.sqrt(n[i])
            ) * compute_weight(i)
            n[i] += (error * value) ** 2

    model = fit_quality_model(docs, labels_df, bits=12, rounds=3)
    np.testing.assert_allclose(
        model.weights, [compute_weight(i) for i in range(4096)], atol=1e-4
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_quality(docs, model), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx([predict(row) for row in rows], abs=1e-4)
    assert (
        scores[-1]
        < 0.3
        < score_quality(docs.selectExpr("left(text, 300000) text"), model)
        .tail(1)[0]
        .score
    )


def test_flattened_trees_match_recursive_traversal(graded):
    texts, _, docs, labels_df = graded
    trees = fit_quality_trees(docs, labels_df)

    def get_leaf_value(tree: int, node: int, x: np.ndarray) -> float:
        if node >= trees.features.shape[1]:
            return trees.leaves[tree, node - trees.features.shape[1]]
        return get_leaf_value(
            tree,
            2 * node
            + (
                2 if x[trees.features[tree, node]] > trees.thresholds[tree, node] else 1
            ),
            x,
        )

    rows = (
        build_feature_matrix(compute_text_statistics(pa.array([text])))[0]
        for text in texts
    )
    expected = [
        logistic(
            trees.bias
            + sum(get_leaf_value(tree, 0, x) for tree in range(len(trees.leaves)))
        )
        for x in rows
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            apply_quality_rules(docs, trees), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(expected)
    assert expected[-1] < 0.5 < expected[1]


def test_shards_and_slots_match_rendezvous_hashing_and_hash_order(spark):
    weights = {0: 1.0, 3: 2.5, 7: 0.5}
    shards = defaultdict(list)
    for doc_id in [None, *range(-50, 400)]:
        key = pack_long(
            spark_hash(pack_int(9), None if doc_id is None else str(doc_id).encode())
        )
        shards[
            max(
                weights,
                key=lambda shard: weights[shard]
                / -math.log(hash_to_uniform(key, pack_int(shard))),
            )
        ].append(doc_id)
    expected = [
        (shard, *slot_and_id)
        for shard, ids in sorted(shards.items())
        for slot_and_id in enumerate(
            sorted(
                ids,
                key=lambda doc_id: spark_hash(pack_int(9), pack_long(doc_id), b"text"),
            )
        )
    ]
    docs = create_documents_df(spark, [(doc_id, "text") for _, _, doc_id in expected])
    assert (
        collect_sorted_rows(
            assign_shards(docs, weights, seed=9), "shard", "slot", "doc_id"
        )
        == expected
    )
