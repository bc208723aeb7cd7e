"""Test toxicity and quality scoring: exact results for rules, and model accuracy on held-out rows.

The toxic terms and their obfuscated spellings are synthetic test data.
"""

import math
import random
import string

import numpy as np
import pytest

from morrowatt.llm.boosting import Booster
from morrowatt.llm.folding import fold_text
from morrowatt.llm.quality_classifier import Ftrl, fit_quality_model, score_quality
from morrowatt.llm.quality_rules import apply_quality_rules, fit_quality_trees
from morrowatt.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from morrowatt.llm.training import labelled_sample
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    create_documents_df,
    replace_random_words,
    random_low_quality_text,
    random_words,
    random_sentence,
)
from tests.support import create_df, collect_sorted_rows


@pytest.mark.parametrize(
    "disguise",
    ["IDIOTS", "1d10t5", "іdіоtѕ", "ｉｄｉｏｔｓ", "𝐢𝐝𝐢𝐨𝐭𝐬", "id!ots!!", "idi​ots$$$"],
)
def test_obfuscated_spellings_normalise_to_plain_spelling(disguise):
    assert fold_text(f"you {disguise}, you") == fold_text("you idiots you")


def test_normalises_uppercase_homoglyphs_and_preserves_standalone_numbers(spark):
    expected_terms = {
        "MORO\N{GREEK CAPITAL LETTER NU}": ["moron"],
        "TRAS\N{GREEK CAPITAL LETTER ETA}": ["trash"],
        "ΗΝΙΑ": ["ηνια"],
        "room 455, or $455": [],
        "you a55": ["ass"],
    }
    lexicon = Lexicon(dict.fromkeys(["moron", "trash", "ass", "ηνια"], 1.0))
    assert (
        dict(
            collect_sorted_rows(
                score_toxicity(
                    create_documents_df(spark, enumerate(expected_terms)), lexicon
                ),
                "text",
                "terms",
            )
        )
        == expected_terms
    )


def test_evidence_is_weighted_normalised_and_excludes_exceptions(spark):
    lexicon = Lexicon(
        {"trash": 1.0, "loser*": 2.0, "sad loser": 3.0, "ass": 1.0},
        ["trash can"],
        threshold=0.5,
    )
    expected_evidence = {
        "tr4sh": 1,
        "such trash, you L0SERS": 3 / 2,
        "the trash can stays": 0,
        "trash by trash can": 1 / 2,
        "trash cannot": 1 / math.sqrt(2),
        "a $ad\n1oser indeed": 5 / 2,
        "classic assets closer": 0,
    }
    scored_df = score_toxicity(
        create_documents_df(spark, enumerate(expected_evidence)), lexicon
    )
    assert dict(collect_sorted_rows(scored_df, "text", "evidence")) == pytest.approx(
        expected_evidence
    )
    assert dict(collect_sorted_rows(scored_df, "text", "score")) == pytest.approx(
        {t: e / (e + 0.5) for t, e in expected_evidence.items()}
    )


def test_lexicon_learns_toxic_words_and_stems_but_not_cooccurring_words(spark):
    rng = random.Random(1)

    def make_toxic_doc_words():
        words = random_words(rng, rng.randint(20, 90))
        for _ in range(3):
            words.insert(
                rng.randrange(len(words)),
                rng.choice(["zorx", "Z0rx!", f"quax{random_sentence(rng, 1)}"]),
            )
        return words

    duplicated_words = [
        *make_toxic_doc_words(),
        "innocent",
        "bystander",
        *make_toxic_doc_words(),
    ]
    rows = [
        (
            n,
            (
                " ".join(make_toxic_doc_words())
                if n % 8 == 0
                else random_sentence(rng, rng.randint(5, 90))
            ),
        )
        for n in range(600)
    ]
    rows += [
        (-8 * n, replace_random_words(rng, duplicated_words, 1)) for n in range(1, 15)
    ]
    labels_df = create_df(
        spark, [(n, int(n % 8 == 0)) for n, _ in rows if n < 400], LABELS_SCHEMA
    )
    lexicon = fit_lexicon(create_documents_df(spark, rows), labels_df)
    assert set(lexicon.weights) == {"zorx", "quax*"}
    flagged_df = score_toxicity(create_documents_df(spark, rows), lexicon).where(
        "doc_id >= 400 AND score >= 0.5"
    )
    assert collect_sorted_rows(flagged_df, "doc_id") == [
        (n,) for n in range(400, 600, 8)
    ]


def test_lexicon_learns_original_spelling_of_long_and_rare_terms_despite_duplicated_text(
    spark,
):
    rng = random.Random(5)
    long_word = "bafi" + "l" * 37
    duplicated_text = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(5500)
    )
    texts = [(f"{duplicated_text} {random_sentence(rng, 2)}", 1) for _ in range(30)]
    texts += [
        (f"{random_sentence(rng, 9)} {word} {random_sentence(rng, 9)}", 1)
        for word in [long_word, "lulz"] * 15 + ["1ulz"]
    ]
    texts += [
        (f"{long_word[:12]} lulzy {random_sentence(rng, 20)}", 0) for _ in range(40)
    ] + [(random_sentence(rng, 400_000), 0)]
    docs = create_documents_df(
        spark,
        [(n, text, "x") for n, (text, _) in enumerate(texts)],
        f"{DOCS_SCHEMA}, label string, term string",
    )
    lexicon = fit_lexicon(
        docs,
        create_df(
            spark, [(n, label) for n, (_, label) in enumerate(texts)], LABELS_SCHEMA
        ),
    )
    assert set(lexicon.weights) == {long_word, "lulz"}


@pytest.fixture(scope="module")
def graded(spark):
    """Build documents in which every fifth text is low quality, with labels for the first 300."""
    rng = random.Random(2)
    rows = [
        (
            n,
            (
                random_low_quality_text(rng)
                if n % 5 == 0
                else random_sentence(rng, rng.randint(20, 200))
            ),
        )
        for n in range(450)
    ]
    return create_documents_df(spark, rows), create_df(
        spark, [(n, int(n % 5 > 0)) for n in range(300)], LABELS_SCHEMA
    )


def test_classifier_generalises_and_is_independent_of_partitioning(graded):
    docs, labels_df = graded
    model = fit_quality_model(docs, labels_df, share_rows=100)
    rejected_df = score_quality(docs, model).where("doc_id >= 300 AND score < 0.3")
    assert collect_sorted_rows(rejected_df, "doc_id") == [
        (n,) for n in range(300, 450, 5)
    ]
    assert (
        fit_quality_model(docs.repartition(3), labels_df, share_rows=100).weights
        == model.weights
    ).all()


def test_ftrl_converges_to_maximum_likelihood_and_keeps_weak_weights_at_zero():
    ftrl, (z, n) = Ftrl(alpha=0.1, l1=1.0), np.zeros((2, 2))
    for step in range(4000):
        ftrl.update(z, n, np.array([0, 1]), np.array([1.0, 0.001]), int(step % 4 > 0))
    assert list(ftrl.weights(z, n)) == [pytest.approx(math.log(3), abs=0.02), 0]


def test_trees_reject_low_quality_text_that_passes_base_rules(graded):
    docs, labels_df = graded
    scored_df = apply_quality_rules(docs, fit_quality_trees(docs, labels_df)).where(
        "doc_id >= 300"
    )
    assert collect_sorted_rows(scored_df.where("NOT kept"), "doc_id") == [
        (n,) for n in range(300, 450, 5)
    ]
    assert scored_df.where("NOT kept AND NOT base_failed").count() > 10


def test_base_rules_reject_text_just_beyond_thresholds(spark):
    def make_text(n_filler_words):
        return "a b c d e " * 2 + " ".join(map(str, range(n_filler_words)))

    docs = create_documents_df(
        spark,
        enumerate(
            ["1 2 3 4 5 6 7 8 9", "1 2 3 4 5 6 7 8 9 10", make_text(39), make_text(40)]
        ),
    )
    scored_df = apply_quality_rules(
        docs, fit_quality_trees(docs, create_df(spark, [], LABELS_SCHEMA))
    )
    expected = [(0, True, False), (1, False, True), (2, True, False), (3, False, True)]
    assert collect_sorted_rows(scored_df, "doc_id", "base_failed", "kept") == expected


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(3)
    x = rng.uniform(size=(2000, 3))
    labels = (x[:, 0] - x[:, 1] + 0.5 * np.sin(12 * x).sum(axis=1) > 0).astype(int)

    def compute_prediction_deltas(feature, constraints):
        trees = Booster(n_trees=30).fit(x, labels, np.array(constraints))
        grid = np.repeat(x[:50], 40, axis=0)
        grid[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        assert ((trees.probability(x) > 0.5) == labels).mean() > 0.75
        return np.diff(trees.probability(grid).reshape(50, 40))

    assert (
        compute_prediction_deltas(0, [1, -1, 0]).min()
        >= 0
        >= compute_prediction_deltas(1, [1, -1, 0]).max()
    )
    assert (
        compute_prediction_deltas(2, [1, -1, 0]).min() < -0.01
        and compute_prediction_deltas(0, [0, 0, 0]).min() < -0.01
    )


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    docs = create_documents_df(
        spark,
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e"), (None, "f")],
    )
    labels_df = create_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (3, None), (4, 0), (4, 1), (5, 7), (None, 1)],
        LABELS_SCHEMA,
    )
    with labelled_sample(docs, labels_df, 10) as sample_df:
        assert collect_sorted_rows(sample_df, "doc_id", "text", "label") == [
            (1, "a", 1),
            (2, "", 0),
        ]
    with labelled_sample(docs, labels_df, 1) as sample_df:
        assert sample_df.count() == 1


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(1, 0)]])
def test_models_handle_empty_or_single_class_labels(spark, labels):
    docs = create_documents_df(spark, [(1, "some words here"), (2, None)])
    labels_df = create_df(spark, labels, LABELS_SCHEMA)
    expected_sign = np.sign(labels[0][1] - 0.5) if labels else 0
    assert fit_lexicon(docs, labels_df).weights == {}
    assert (
        np.sign(
            score_quality(docs, fit_quality_model(docs, labels_df, rounds=1))
            .first()
            .score
            - 0.5
        )
        == expected_sign
    )
    assert (
        np.sign(
            apply_quality_rules(docs, fit_quality_trees(docs, labels_df)).first().score
            - 0.5
        )
        == expected_sign
    )
