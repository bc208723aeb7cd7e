"""Helpers for building small test corpora. All words, insults, questions and credentials in them are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"
BENCHMARK_SCHEMA = "item_id bigint, text string"

_SYLLABLES = "ba de fi go hu ké mo na pü ra se ti vo wu".split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_sentence(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def replace_random_words(rng: random.Random, words: Sequence[str], n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words and return the space-joined text."""
    edited_words = list(words)
    for pos in rng.sample(range(len(edited_words)), n_edits):
        (edited_words[pos],) = random_words(rng, 1)
    return " ".join(edited_words)


def assign_random_ids(
    rng: random.Random, texts: Sequence[str | None]
) -> list[tuple[int, str | None]]:
    """Pair each text with a unique random id. The ids are unordered and may be negative."""
    return list(zip(rng.sample(range(-20, 5 * len(texts)), len(texts)), texts))


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    return create_df(spark, list(rows), schema)


def random_low_quality_text(rng: random.Random) -> str:
    """Generate a random text that a quality filter should reject."""
    words = random_words(rng, rng.randint(30, 120))
    candidates = [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}{rng.choice('#$%&') * 3}" for word in words),
        " ".join(word for word in words[:4] for _ in range(15)),
    ]
    return rng.choice(candidates)
