"""Test every operator and stage on nulls, empty and very long texts, duplicates, column name conflicts and empty input."""

import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from morrowatt.llm.boosting import Booster
from morrowatt.llm.decontamination import Decontaminator
from morrowatt.llm.jaccard_join import JaccardJoin
from morrowatt.llm.line_dedup import LineDedup
from morrowatt.llm.quality_classifier import QualityModel, score_quality
from morrowatt.llm.quality_rules import FEATURES, apply_quality_rules
from morrowatt.llm.secret_scan import SecretScanner
from morrowatt.llm.substring_dedup import remove_repeats
from morrowatt.llm.toxicity import Lexicon, score_toxicity
from tests.llm.corpus import BENCHMARK_SCHEMA, random_sentence
from tests.support import create_df

PASSAGE, OTHER = (random_sentence(random.Random(seed), 60) for seed in (1, 2))
# The toxic term and the password at the end of the text are synthetic.
LONG_TEXT = f"{random_sentence(random.Random(3), 100_000)}\n{PASSAGE}\nzorx password=made-up-one"
ROWS = {
    "first": (1, PASSAGE, "a"),
    "repeated": (1, PASSAGE, "a"),
    "same id": (1, OTHER, "b"),
    "no id": (None, PASSAGE, None),
    "null": (3, None, "a"),
    "all null": (None, None, None),
    "empty": (4, "", "c"),
    "blank": (5, " \n\t", "b"),
    "long": (6, LONG_TEXT, "a"),
}
EMPTY_TEXT_CASES = ("null", "all null", "empty", "blank")
# Names the operators use for intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = "bundle doc_order text_hash node root rank ranks size count rate copy weight target cell key a.b".split()
# Output columns, which overwrite input columns of the same name.
RESULT_COLUMNS = (
    "Score n_words kept_text component_id leaks secrets removed_lines slot".split()
)

EMPTY_BOOSTER = Booster(n_trees=1).fit(
    np.empty((0, len(FEATURES))), np.empty(0), np.zeros(len(FEATURES))
)
OPERATORS = {
    "repeats": remove_repeats,
    "toxicity": lambda docs: score_toxicity(docs, Lexicon({"zorx": 1.0})),
    "quality": lambda docs: score_quality(docs, QualityModel(np.zeros(16))),
    "rules": lambda docs: apply_quality_rules(docs, EMPTY_BOOSTER),
    "secrets": SecretScanner().scan,
    "groups": JaccardJoin().groups,
    "lines": LineDedup().remove_duplicates,
    "leaks": lambda docs: Decontaminator().flag(
        docs, create_df(docs.sparkSession, [(1, PASSAGE)], BENCHMARK_SCHEMA)
    ),
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(*row, case) for case, row in ROWS.items()]
    docs = create_df(
        spark, rows, "doc_id bigint, text string, source string, case string"
    )
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS + RESULT_COLUMNS}
    return docs.withColumns(extra_columns | {"tags": F.create_map("case", "source")})


@pytest.fixture(scope="module")
def results(spark, odd, data_dir):
    """Yield futures of ``(rows, dtypes)`` for each operator and stage, on edge-case input and on empty input."""

    def run(name, docs):
        result_df = (
            OPERATORS[name](docs)
            if name in OPERATORS
            else STAGES[name](spark, docs, data_dir)
        )
        return [row.asDict() for row in result_df.collect()], result_df.dtypes

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: [pool.submit(run, name, docs) for docs in (odd, odd.limit(0))]
            for name in OPERATORS | STAGES
        }
        pool.shutdown(cancel_futures=True)


def column(results, name, field):
    return {row["case"]: row[field] for row in results[name][0].result()[0]}


@pytest.mark.parametrize("name", OPERATORS | STAGES)
def test_empty_input_returns_empty_output_with_same_schema(results, name):
    (_, dtypes), empty_result = (future.result() for future in results[name])
    assert empty_result == ([], dtypes)


@pytest.mark.parametrize("name", OPERATORS | STAGES)
def test_other_columns_pass_through(results, odd, name):
    rows, dtypes = results[name][0].result()
    assert len({name.lower() for name, _ in dtypes}) == len(dtypes)
    for row in rows:
        assert (row["doc_id"], row["text"], row["source"]) == ROWS[row["case"]]
        assert [
            row[name] for name in CONFLICTING_COLUMNS
        ] == CONFLICTING_COLUMNS and row["tags"] == {row["case"]: row["source"]}
    if name in OPERATORS or name == "sharding":
        assert sorted(row["case"] for row in rows) == sorted(ROWS)
    else:
        assert dtypes == odd.dtypes and all(
            row[name] == name for row in rows for name in RESULT_COLUMNS
        )


def test_dedup_orders_null_ids_last_and_keeps_text_of_identical_rows(results):
    assert column(results, "repeats", "n_removed") == dict.fromkeys(ROWS, 0) | {
        "no id": 60,
        "long": 60,
    }
    assert column(results, "lines", "removed_lines") == dict.fromkeys(ROWS, []) | {
        "no id": [0],
        "long": [1],
    }


def test_null_and_blank_texts_have_defined_results(results):
    expected = {
        ("repeats", "kept_text"): "",
        ("toxicity", "score"): 0,
        ("quality", "score"): 0.5,
        ("rules", "base_failed"): True,
        ("secrets", "secrets"): [],
        ("groups", "n_shingles"): 0,
        ("leaks", "leaks"): [],
    }
    for (name, field), value in expected.items():
        assert [column(results, name, field)[case] for case in EMPTY_TEXT_CASES] == [
            value
        ] * len(EMPTY_TEXT_CASES)
    assert [
        column(results, "lines", "kept_text")[case] for case in EMPTY_TEXT_CASES
    ] == ["", "", "", " \n\t"]
    assert (
        column(results, "quality_classifier", "text")
        .keys()
        .isdisjoint(EMPTY_TEXT_CASES)
    )


def test_long_text_is_processed_without_truncation(results):
    assert column(results, "toxicity", "terms")["long"] == ["zorx"]
    assert column(results, "secrets", "secrets")["long"] == [
        ("assign", len(LONG_TEXT) - 11, len(LONG_TEXT))
    ]
    assert column(results, "rules", "n_words")["long"] == 100_062
    contaminated_cases = {
        case
        for case, is_contaminated in column(results, "leaks", "contaminated").items()
        if is_contaminated
    }
    assert contaminated_cases == {"first", "repeated", "no id", "long"}


def test_jaccard_join_links_duplicate_rows_and_keeps_one(results):
    duplicate_link_counts = dict.fromkeys(["first", "repeated", "no id"], 2)
    assert (
        column(results, "groups", "n_links")
        == dict.fromkeys(ROWS, 0) | duplicate_link_counts
    )
    assert column(results, "groups", "component_id") == {
        case: row[0] for case, row in ROWS.items()
    } | {"no id": 1}
    dropped_cases = set(ROWS) - set(column(results, "jaccard_join", "doc_id"))
    assert dropped_cases in ({"first", "no id"}, {"repeated", "no id"})


def test_duplicate_rows_are_sampled_equally_and_get_adjacent_slots(results):
    sampled_cases = [row["case"] for row in results["source_mixing"][0].result()[0]]
    assert sampled_cases.count("first") == sampled_cases.count("repeated")
    assert [
        sampled_cases.count(case)
        for case in ("no id", "all null", "same id", "blank", "empty")
    ] == [3, 3, 3, 3, 0]
    shard, slot = (column(results, "sharding", field) for field in ("shard", "slot"))
    assert (
        shard["first"] == shard["repeated"] == shard["same id"]
        and abs(slot["first"] - slot["repeated"]) == 1
    )
    assert len({(shard[case], slot[case]) for case in ROWS}) == len(ROWS)
