"""Tests for benchmark decontamination. All benchmark questions here are synthetic."""

import random
import re

import pytest

from morrowatt.llm.decontamination import Decontaminator
from tests.llm import brute_force
from tests.llm.corpus import BENCHMARK_SCHEMA, create_documents_df, random_sentence
from tests.support import create_df, collect_sorted_rows

QUESTION_TEMPLATE = "{0} walks {2} {4} to visit {1}, and then {5} walks {3} {4} more. How far is {1} from the start of the walk?"
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format("Ann", "Bob", 3, 4.5, "km", "Ann")),
    (2, "which gas do green plants take in"),
    (3, "what is it"),
    (4, "1 2 3 5 8 13 21 34 55 89 144"),
    (5, None),
    (6, "a shirt costs $25 and is sold at 10% less than that"),
    (None, "an item without an id still must not end up in the training data"),
]
EXPECTED_LEAKS = {
    "as printed: " + BENCHMARK_ITEMS[0][1]: [(1, False)],
    BENCHMARK_ITEMS[0][1].upper().replace(" ", "!! "): [(1, False)],
    BENCHMARK_ITEMS[0][1].lower(): [(1, False)],
    BENCHMARK_ITEMS[1][1].title(): [(2, False)],
    BENCHMARK_ITEMS[1][1].replace(" ", "$$$ "): [(2, False)],
    "a shirt costs €40 and is sold at 15 % less than that": [(6, True)],
    QUESTION_TEMPLATE.format("Émile", "Zoe", "twelve", "1,250", "miles", "Émile"): [
        (1, True)
    ],
    QUESTION_TEMPLATE.format("Carl", "Dora", 7, 8, "miles", "Eve").partition(" more")[
        0
    ]: [],
    QUESTION_TEMPLATE.format("Carl", "Carl", 7, 8, "miles", "Carl").partition(" more")[
        0
    ]: [],
    "Quiz: which gas do green plants take in?": [(2, False)],
    "so what is it": [],
    "Look. What is it? A bird.": [(3, False)],
    "9 8 7 6 5 4 3 2 1 0 10 11": [],
    "see 1, 2, 3, 5, 8, 13, 21, 34, 55, 89": [(4, False)],
    "Ann walks 3 km to visit Bob and stays there for the whole of the long day": [],
    BENCHMARK_ITEMS[-1][1]: [(None, False)],
}


@pytest.mark.parametrize(
    "decontaminator", [Decontaminator(), Decontaminator(max_broadcast_windows=0)]
)
def test_flags_only_quoted_items_and_consistent_variants(spark, decontaminator):
    docs_df = create_documents_df(spark, enumerate(EXPECTED_LEAKS))
    benchmark_df = create_df(
        spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:2], BENCHMARK_SCHEMA
    )
    flagged = decontaminator.flag(docs_df, benchmark_df).collect()
    assert {
        row.text: list({(leak.item_id, leak.reparameterised) for leak in row.leaks})
        for row in flagged
    } == EXPECTED_LEAKS
    assert all(row.contaminated == bool(EXPECTED_LEAKS[row.text]) for row in flagged)
    clean_df = decontaminator.drop_contaminated(docs_df, benchmark_df)
    assert collect_sorted_rows(clean_df, "text") == sorted(
        (text,) for text, leaks in EXPECTED_LEAKS.items() if not leaks
    )


def test_detects_reparameterised_items_that_are_mostly_slots(spark):
    items = [
        "What is 15% of 80 dollars?",
        "Add 3 kg to 3 kg and 5 g",
        "is a whale or a shark the larger animal",
    ]
    expected = {
        "What is 20% of 50 euros?": [(0, True)],
        "what is 20% of 50 euros?": [(0, True)],
        "What Is 15% Of 80 Dollars?": [(0, False)],
        "Add 7 lb to 7 lb and 2 oz": [(1, True)],
        "Add 7 lb to 8 lb and 2 oz": [],
        "What was 20% off 50 euros?": [],
        "Summer Sale 20% Under 50 Euros": [],
        "Is A Whale Or A Shark The Larger Animal": [(2, False)],
        "Build A Shed On A Budget This Coming Spring": [],
    }
    docs_df = create_documents_df(spark, enumerate(expected))
    benchmark_df = create_df(spark, list(enumerate(items)), BENCHMARK_SCHEMA)
    flagged = Decontaminator().flag(docs_df, benchmark_df).collect()
    assert {
        row.text: [(leak.item_id, leak.reparameterised) for leak in row.leaks]
        for row in flagged
    } == expected


def find_leaks(spark, items, texts):
    docs_df = create_documents_df(spark, enumerate(texts))
    benchmark_df = create_df(spark, list(enumerate(items)), BENCHMARK_SCHEMA)
    return {
        row.text: [tuple(leak) for leak in row.leaks]
        for row in Decontaminator().flag(docs_df, benchmark_df).collect()
    }


def test_short_items_match_only_whole_lines_or_sentences(spark):
    expected = {
        "Who wrote Pride and Prejudice?": [(0, 5, 0, False)],
        "Quiz 3.5: WHO wrote 'Pride and Prejudice'\nNobody knew": [(2, 7, 0, False)],
        "She is the one who wrote Pride and Prejudice.": [],
        "Who wrote Pride and Prejudice and Zombies?": [],
        "Well, then. " * 700 + "True. Why not?": [(1400, 1403, 1, False)],
        "Why not?": [],
    }
    assert (
        find_leaks(
            spark,
            ["Who wrote Pride and Prejudice?", "True! Why not?", "?!", ""],
            expected,
        )
        == expected
    )


def test_scripts_without_spaces_are_matched_by_character(spark):
    expected = {
        "他问世界上最高的山峰是哪一座呢": [(2, 14, 0, False)],
        "世界上最长的河流是哪一条？": [],
        "한국어 문장은 띄어 쓴다. 世界上最高的山峰是哪一座": [(4, 16, 0, False)],
        "老师说小明有12个苹果，又买了7个，现在他一共有几个苹果？": [(3, 25, 1, True)],
    }
    items = [
        "世界上最高的山峰是哪一座？",
        "小明有3个苹果，又买了5个，现在他一共有几个苹果？",
    ]
    assert find_leaks(spark, items, expected) == expected


def test_slot_values_are_normalised_and_may_span_multiple_words(spark):
    template = (
        "{0} works {1} on Monday and {2} on Tuesday, so {0} rests for {3} on Sunday"
    )
    expected = {
        template.format("Bob", "1 hour", "5 hours", "one hr"): [(0, 19, 0, True)],
        template.format("Mary Jane", "6 days", "twenty-five days", "six days"): [
            (0, 22, 0, True)
        ],
        "Jean-Luc Picard asked. " * 200
        + template.format("Zoe", "1,000 min", "2 min", "1000 min"): [
            (800, 819, 0, True)
        ],
        template.format("Bob", "1 hour", "5 hours", "two hours"): [],
        template.format("Bob", "1 hour", "5 days", "one hour"): [],
    }
    assert (
        find_leaks(
            spark,
            [template.format("Ann Lee", "3 hours", "2 hours", "3 hours")],
            expected,
        )
        == expected
    )


def test_agrees_with_reference_template_matcher_on_generated_variants(spark):
    rng = random.Random(2)
    spellings = {
        "name": [
            ["Ann"],
            ["Bob"],
            ["Émile"],
            ["Mary Jane"],
            ["Jean-Luc"],
            ["Li Na Wong"],
        ],
        "number": [
            ["1", "one"],
            ["3", "three"],
            ["4.5"],
            ["25", "twenty-five", "twenty five"],
            ["1250", "1,250"],
        ],
        "unit": [["hour", "hours"], ["km", "kilometres"], ["foot", "feet"], ["kg"]],
    }
    canonical_forms = {
        word: aliases[0]
        for alias_groups in spellings.values()
        for aliases in alias_groups
        for word in aliases
    }

    def random_template():
        """Generate alternating literals and slots. Each slot is a type and the index of one of its two variables."""
        return [
            (
                random_sentence(rng, rng.randint(1, 3)),
                rng.choice(list(spellings)),
                rng.randrange(2),
            )
            for _ in range(6)
        ]

    def sample_slot_values(template, noise_rate=0.0, choose_spelling=rng.choice):
        bindings = {
            slot_type: rng.sample(values, 2) for slot_type, values in spellings.items()
        }
        slot_aliases = [
            (
                rng.choice(spellings[slot_type])
                if rng.random() < noise_rate
                else bindings[slot_type][var_index]
            )
            for _, slot_type, var_index in template
        ]
        return list(map(choose_spelling, slot_aliases))

    def render(template, values):
        return " ".join(
            f"{literal} {value}" for (literal, _, _), value in zip(template, values)
        )

    def is_variant(text, template, item_values):
        slot_patterns = [
            f"({'|'.join(word for aliases in spellings[slot_type] for word in aliases)})"
            for _, slot_type, _ in template
        ]
        if not (match := re.search(render(template, slot_patterns) + r"\?", text)):
            return False
        substitutions = {
            (item_value, canonical_forms[doc_value])
            for item_value, doc_value in zip(item_values, match.groups())
        }
        person_names = [
            doc_value for _, doc_value in substitutions if doc_value[0].isupper()
        ]
        doc_windows, item_windows = (
            brute_force.sliding_windows(re.split("[ -]", question), 10)
            for question in (match[0], render(template, item_values))
        )
        return (
            bool(set(doc_windows) & set(item_windows))
            or len(substitutions) == len(set(item_values))
            and len(person_names) == len(set(person_names))
        )

    items = [
        (template, sample_slot_values(template, choose_spelling=min))
        for template in (random_template() for _ in range(20))
    ]
    variants = [
        render(template, sample_slot_values(template)) for template, _ in items * 15
    ]
    distractors = [
        render(template, sample_slot_values(template, noise_rate=0.5))
        for template, _ in items * 15
    ]
    distractors += [
        render(template, sample_slot_values(template))
        for template in (random_template() for _ in range(300))
    ]
    texts = [
        f"{random_sentence(rng, 9)}. {text}? {random_sentence(rng, 5)}"
        for text in variants + distractors
    ]
    leaks = find_leaks(spark, [render(*item) for item in items], texts)
    assert [bool(leaks[text]) for text in texts] == [
        any(is_variant(text, *item) for item in items) for text in texts
    ]
    assert all(leaks[text] for text in texts[:300]) and not any(
        leaks[text] for text in texts[600:]
    )
    assert 50 < sum(bool(leaks[text]) for text in texts[300:600]) < 250


def test_detects_single_window_at_any_offset_in_long_text(spark):
    rng = random.Random(1)
    item = random_sentence(rng, 10)
    offsets = [0, *range(244, 259), 511, 512, 40_000]
    rows = [
        (
            offset,
            f"{random_sentence(rng, offset)} {item} {random_sentence(rng, offset % 3)}",
        )
        for offset in offsets
    ]
    flagged = (
        Decontaminator()
        .flag(
            create_documents_df(spark, rows),
            create_df(spark, [(7, item)], BENCHMARK_SCHEMA),
        )
        .collect()
    )
    assert {row.doc_id: row.leaks for row in flagged} == {
        offset: [(offset, offset + 10, 7, False)] for offset in offsets
    }


def test_empty_benchmark_drops_no_documents(spark):
    docs_df = create_documents_df(spark, enumerate(EXPECTED_LEAKS))
    assert Decontaminator().drop_contaminated(
        docs_df, create_df(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(EXPECTED_LEAKS)
