"""Detect license text with a positional inverted index of rare words, using only Spark SQL functions.

The first pass computes the document frequency of each template word. For each key phrase, the words with the highest
inverse document frequency (IDF) are indexed with their positions in the template. The second pass looks up each
document's words in the index. Each posting implies a template start offset, and postings with the same offset form
a candidate. A candidate matches if it contains all key phrases and covers enough of the template's other text.

No text is shuffled, and only template words are collected to the driver. Every match must contain the indexed words,
so corpus word frequencies affect performance only, not the result.
"""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.llm.frames import let, temp_column_name
from morrowatt.llm.license_templates import TEMPLATES, Template

# Matches runs of digits, the letters a-z and non-ASCII characters. Expects lowercased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_POSTINGS_SCHEMA = "map<string, array<struct<phrase: int, position: int>>>"
_PHRASES_SCHEMA = (
    "array<struct<template: int, position: int, words: array<string>, n_indexed: int>>"
)
_TEMPLATES_SCHEMA = (
    "array<struct<label: string, length: int, slack: int, relevance: double,"
    " keys: array<string>, pairs: array<string>>>"
)


@dataclass(frozen=True)
class LicenseScanner:
    """Matches documents against ``templates``, ignoring case, ASCII punctuation, comment markers and line breaks.

    Templates with key phrases allow fuzzy matches, which may extend ``slack`` words past either end and must contain
    at least ``min_coverage`` of the template's word bigrams. ``rare_words`` words are indexed per key phrase.
    """

    templates: Sequence[Template] = TEMPLATES
    min_coverage: float = 0.6
    slack: int = 12
    rare_words: int = 2

    def __post_init__(self):
        if self.rare_words < 1:
            raise ValueError("at least one word of each key phrase must be indexed")
        for template in self.templates:
            _locate_key_phrases(template)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``licenses`` and ``score`` (the highest match score, or 0 if nothing matches).

        ``licenses`` lists all matches by position. Each has half-open ``start`` and ``end`` word offsets, the
        ``template`` index, its ``label``, and a ``score`` equal to the template's coverage times its relevance.

        Null and empty texts have no words and no matches. Long texts are not truncated. All rows are kept, including
        duplicates and rows without an id, and other columns pass through.
        """
        index = _TemplateIndex(self, self.inverse_frequencies(docs))

        def summarize(words: Column, matches: Column) -> Column:
            score = F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score")
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                matches.alias("licenses"),
                score,
            )

        result = let(
            _tokenize_text_column(),
            lambda words: let(
                index.matches(words), lambda matches: summarize(words, matches)
            ),
        )
        # A generator is evaluated once per row, no matter how many downstream columns and filters use its result.
        result_col = temp_column_name("found")
        scanned = docs.withColumn(result_col, F.explode_outer(F.array(result)))
        return scanned.withColumns(
            {
                field: F.col(result_col)[field]
                for field in ("n_words", "licenses", "score")
            }
        ).drop(result_col)

    def inverse_frequencies(self, docs: DataFrame) -> dict[str, float]:
        """Return the inverse document frequency of each template word, over all documents and templates."""
        doc_freqs = Counter(
            word
            for template in self.templates
            for word in set(_tokenize(template.text))
        )
        # The empty string is never a word, so use it as a sentinel to count the documents.
        doc_words = docs.select(
            F.explode(
                F.array_append(F.array_distinct(_tokenize_text_column()), "")
            ).alias("word")
        )
        doc_freqs.update(
            dict(
                doc_words.where(F.col("word").isin("", *doc_freqs))
                .groupBy("word")
                .count()
                .collect()
            )
        )
        n_texts = doc_freqs.pop("", 0) + len(self.templates)
        return {
            word: math.log(n_texts / doc_freq) for word, doc_freq in doc_freqs.items()
        }


class _TemplateIndex:
    """Templates, key phrases and rare-word postings, embedded in the query plan as literals."""

    def __init__(self, scanner: LicenseScanner, idf: Mapping[str, float]):
        postings = defaultdict(list)
        phrases = []
        templates = []
        for template_id, template in enumerate(scanner.templates):
            words, key_phrases = _tokenize(template.text), _locate_key_phrases(template)
            for start, phrase in key_phrases:
                rarest = sorted(
                    range(start, start + len(phrase)), key=lambda i: -idf[words[i]]
                )[: scanner.rare_words]
                for pos in rarest:
                    postings[words[pos]].append(
                        {"phrase": len(phrases), "position": pos}
                    )
                phrases.append(
                    {
                        "template": template_id,
                        "position": start,
                        "words": phrase,
                        "n_indexed": len(rarest),
                    }
                )
            templates.append(
                {
                    "label": template.label,
                    "length": len(words),
                    "slack": scanner.slack if template.key_phrases else 0,
                    "relevance": template.relevance,
                    "keys": [f" {' '.join(phrase)} " for _, phrase in key_phrases],
                    "pairs": sorted(
                        {
                            f"{word} {next_word}"
                            for word, next_word in zip(words, words[1:])
                        }
                    ),
                }
            )
        self._rare_words = list(postings)
        self._min_coverage = scanner.min_coverage
        self._postings = F.from_json(F.lit(json.dumps(postings)), _POSTINGS_SCHEMA)
        self._phrases = F.from_json(F.lit(json.dumps(phrases)), _PHRASES_SCHEMA)
        self._templates = F.from_json(F.lit(json.dumps(templates)), _TEMPLATES_SCHEMA)

    def matches(self, words: Column) -> Column:
        verified = F.array_compact(
            F.transform(self._candidates(words), lambda x: self._verify(words, x))
        )

        def deduplicate(sorted_matches: Column) -> Column:
            """Drop duplicate matches, which arise when edits shift the key phrases' origins a few words apart."""

            def is_duplicate(match: Column, previous: Column) -> Column:
                within_slack = (
                    match["origin"] - previous["origin"]
                    <= self._templates[match["template"]]["slack"]
                )
                return F.coalesce(
                    (match["template"] == previous["template"]) & within_slack,
                    F.lit(False),
                )

            return F.filter(
                sorted_matches,
                lambda match, i: ~is_duplicate(match, F.get(sorted_matches, i - 1)),
            )

        return F.sort_array(
            F.transform(
                let(verified, deduplicate), lambda match: match.dropFields("origin")
            )
        )

    def _candidates(self, words: Column) -> Column:
        """Return sorted ``(template, origin)`` pairs, where ``origin`` is the start offset a key phrase hit implies."""

        def lookup_hits(word: Column, pos: Column) -> Column:
            def build_hit(posting: Column) -> Column:
                return F.struct(
                    posting["phrase"].alias("phrase"),
                    (pos - posting["position"]).alias("origin"),
                )

            return F.when(
                word.isin(self._rare_words),
                F.transform(self._postings[word], build_hit),
            )

        def intersect(sorted_hits: Column) -> Column:
            def build_candidate(hit: Column, position: Column) -> Column:
                phrase = self._phrases[hit["phrase"]]
                start = hit["origin"] + phrase["position"]
                has_all_hits = (
                    F.get(sorted_hits, position + phrase["n_indexed"] - 1) == hit
                ) & (start >= 0)
                phrase_matches = (
                    F.slice(words, start + 1, F.size(phrase["words"]))
                    == phrase["words"]
                )
                position = F.struct(
                    phrase["template"].alias("template"), hit["origin"].alias("origin")
                )
                return F.when(has_all_hits, F.when(phrase_matches, position))

            return F.sort_array(
                F.array_compact(F.transform(sorted_hits, build_candidate))
            )

        def deduplicate(sorted_candidates: Column) -> Column:
            return F.filter(
                sorted_candidates,
                lambda x, i: ~x.eqNullSafe(F.get(sorted_candidates, i - 1)),
            )

        return let(
            let(
                F.sort_array(
                    F.flatten(F.array_compact(F.transform(words, lookup_hits)))
                ),
                intersect,
            ),
            deduplicate,
        )

    def _verify(self, words: Column, candidate: Column) -> Column:
        """Return the match at the candidate's offset, or null if verification fails."""
        template = self._templates[candidate["template"]]
        origin = candidate["origin"]
        window_start = F.greatest(origin - template["slack"], F.lit(0))
        end = origin + template["length"]

        def verify_window(window: Column) -> Column:
            text = F.concat(F.lit(" "), F.array_join(window, " "), F.lit(" "))
            bigrams = F.transform(
                window, lambda word, i: F.concat_ws(" ", word, F.get(window, i + 1))
            )
            overlap_ratio = F.try_divide(
                F.size(F.array_intersect(template["pairs"], bigrams)),
                F.size(template["pairs"]),
            )
            has_all_phrases = F.forall(
                template["keys"], lambda phrase: F.contains(text, phrase)
            )
            return F.when(
                has_all_phrases, let(F.coalesce(overlap_ratio, F.lit(1.0)), build_match)
            )

        def build_match(coverage: Column) -> Column:
            match = F.struct(
                F.greatest(origin, F.lit(0)).alias("start"),
                F.least(end, F.size(words)).alias("end"),
                candidate["template"].alias("template"),
                template["label"].alias("label"),
                (coverage * template["relevance"]).alias("score"),
                origin.alias("origin"),
            )
            return F.when(coverage >= self._min_coverage, match)

        return let(
            F.slice(words, window_start + 1, end + template["slack"] - window_start),
            verify_window,
        )


def _tokenize_text_column() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))),
        F.lit(WORD_PATTERN),
        0,
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower())


def _locate_key_phrases(template: Template) -> list[tuple[int, list[str]]]:
    """Return ``(offset, words)`` for the first occurrence of each key phrase in the template."""
    words, located = _tokenize(template.text), []
    for phrase in template.key_phrases or [template.text]:
        phrase_words = _tokenize(phrase)
        offsets = [
            i
            for i in range(len(words))
            if phrase_words and words[i : i + len(phrase_words)] == phrase_words
        ]
        if not offsets:
            raise ValueError(
                f"the template of {template.label} does not hold the key phrase {phrase!r}"
            )
        located.append((offsets[0], phrase_words))
    return located
