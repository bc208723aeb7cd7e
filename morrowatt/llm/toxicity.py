"""Score toxicity by matching a weighted lexicon against folded text with a single Aho-Corasick automaton."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from morrowatt.llm.folding import fold_text, deobfuscate
from morrowatt.llm.frames import apply_text_udf, store, expand_struct
from morrowatt.llm.training import MAX_ROWS, labelled_sample
from morrowatt.workspace import release

# Allowlist of harmless phrases containing a word that is an insult in other contexts.
EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "garbage collect*",
    "guinea pig*",
    "idiot proof",
    "knee jerk",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)

_STEM_LENGTHS = (3, 10)
_SCORE_SCHEMA = "score double, evidence double, terms array<string>"


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A term ending in ``*`` is a stem and matches any word with that prefix.

    A text's evidence is the sum of its match weights divided by the square root of its word count. Among matches
    starting at the same word, only the highest weight counts. Matches inside an exception phrase are ignored.
    The score is ``evidence / (evidence + threshold)``: 0 without a match, and 0.5 at the threshold.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    exceptions: Sequence[str] = EXCEPTIONS
    threshold: float = 0.1

    def __post_init__(self):
        if min([self.threshold, *self.weights.values()]) <= 0:
            raise ValueError("the weights and the threshold must be positive")

    def verdict(self, text: str | Column = "text") -> Column:
        """Return a struct of the text's ``score``, ``evidence`` and distinct contributing ``terms``."""
        matcher = _Matcher(self.weights, self.exceptions)

        def score_batch(texts: pa.Array) -> pa.Array:
            results = [
                self._weigh(matcher, fold_text(text)) for text in texts.to_pylist()
            ]
            evidence = np.array([evidence for evidence, _ in results])
            terms = pa.array([terms for _, terms in results], pa.list_(pa.string()))
            fields = [evidence / (evidence + self.threshold), evidence, terms]
            return pa.StructArray.from_arrays(fields, ["score", "evidence", "terms"])

        return apply_text_udf(score_batch, _SCORE_SCHEMA, text)

    def _weigh(self, matcher: "_Matcher", folded_text: str) -> tuple[float, list[str]]:
        matches_by_weight = sorted(
            matcher.matches(folded_text), key=lambda match: self.weights[match[1]]
        )
        terms = dict(matches_by_weight).values()
        n_words = max(folded_text.count(" ") - 1, 1)
        return math.fsum(self.weights[term] for term in terms) / math.sqrt(
            n_words
        ), sorted(set(terms))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score``, ``evidence`` and ``terms``, computed only from each row's full text and without a shuffle.

    Null and empty texts score 0. All rows, including duplicates, and all other columns are preserved.
    """
    return expand_struct(docs, lexicon.verdict())


class _Matcher:
    """Matches any number of terms and exceptions in a single pass. Spaces mark word boundaries."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for phrase, term in [
            *((term, term) for term in terms),
            *((phrase, None) for phrase in exceptions),
        ]:
            # Add each case variant, because uppercase and lowercase Greek fold to different letters.
            for folded in {
                fold_text(phrase),
                fold_text(phrase.lower()),
                fold_text(phrase.upper()),
                fold_text(phrase.title()),
            }:
                pattern = folded[:-1] if phrase.endswith("*") else folded
                if pattern.strip():
                    self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def matches(self, folded_text: str) -> list[tuple[int, str]]:
        """Return ``(start, term)`` for each match that is not inside an exception phrase."""
        if not len(self._automaton):
            return []
        hits = self._automaton.iter(folded_text)
        spans = [
            (end + 1 - length, folded_text.index(" ", end), term)
            for end, (length, term) in hits
        ]
        valid_matches, exception_end = [], -1
        for start, end, term in sorted(
            spans, key=lambda match: (match[0], -match[1], match[2] is not None)
        ):
            if term is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                valid_matches.append((start, term))
        return valid_matches


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTIONS,
    min_precision: float = 0.6,
    min_significance: float = 10.0,
    max_rows: int = MAX_ROWS,
) -> Lexicon:
    """Learn terms, weights and threshold from at most ``max_rows`` rows of ``labels`` (``doc_id``, ``label``).

    A word or stem is a candidate if at least ``min_precision`` of its occurrences are in toxic texts and its
    log-likelihood ratio against the base rate reaches ``min_significance``. Candidates are retested with occurrences
    deduplicated by neighbouring word, so that the words of one heavily duplicated toxic text do not all become terms.
    Each term takes its most frequent spelling and is weighted by the log ratio of its rates in toxic and clean text.

    Texts and words are never truncated, and no other column is read. Nothing is learned unless both labels occur.
    """
    with labelled_sample(docs, labels, max_rows) as sample:
        texts = store(
            sample.select(
                apply_text_udf(_deobfuscate_batch, "string").alias("text"), "label"
            ).distinct()
        )
    length = F.length("text")
    base_rate = (
        texts.agg(F.try_divide(F.sum(length * F.col("label")), F.sum(length))).first()[
            0
        ]
        or 0.0
    )

    def filter_significant_terms(term_counts: DataFrame) -> DataFrame:
        meets_precision = F.col("toxic") >= max(min_precision, base_rate) * (
            F.col("toxic") + F.col("clean")
        )
        return term_counts.where(
            meets_precision & (_log_likelihood_ratio(base_rate) >= min_significance)
        )

    candidates = store(
        filter_significant_terms(_count_term_occurrences(texts)).drop("toxic")
    )
    confirmed_df = filter_significant_terms(
        _count_distinct_contexts(texts.where(F.col("label") == 1), candidates)
    )
    terms = _drop_redundant_terms(
        confirmed_df.orderBy(
            _log_likelihood_ratio(base_rate).desc(), *_specificity_order()
        ).collect()
    )
    ratios = {
        row.spelling: row.toxic / base_rate / ((row.clean + 0.5) / (1 - base_rate))
        for row in terms
    }
    lexicon = Lexicon(
        {term: math.log(ratio) for term, ratio in ratios.items() if ratio > 1},
        exceptions,
    )

    scored = texts.select(
        lexicon.verdict()["evidence"].alias("evidence"), "label"
    ).toArrow()
    release(texts, candidates)
    threshold = _best_threshold(
        scored["evidence"].to_numpy(), scored["label"].to_numpy()
    )
    return replace(lexicon, threshold=threshold or lexicon.threshold)


def _deobfuscate_batch(texts: pa.Array) -> pa.Array:
    return pa.array([deobfuscate(text) for text in texts.to_pylist()], pa.string())


def _fold_column(deobfuscated_col: str) -> Column:
    return F.replace(deobfuscated_col, F.lit("l"), F.lit("i"))


def _explode_terms(word_col: str) -> Column:
    """Explode a word into one row for itself and one for each of its stems."""
    lengths = F.filter(
        F.sequence(*map(F.lit, _STEM_LENGTHS)),
        lambda length: length <= F.length(word_col),
    )
    stems = F.transform(
        lengths, lambda length: F.concat(F.left(word_col, length), F.lit("*"))
    )
    return F.explode(F.array_append(stems, F.col(word_col)))


def _count_term_occurrences(texts: DataFrame) -> DataFrame:
    """Return ``(term, toxic, clean)`` counts for all folded words and their stems. A word counts once per text."""
    words = texts.select(
        "label",
        F.explode(F.array_distinct(F.split(_fold_column("text"), " "))).alias("word"),
    )
    words = words.where(F.col("word") != "").groupBy("word")
    words = words.agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    terms = words.withColumn("term", _explode_terms("word"))
    return terms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _count_distinct_contexts(
    toxic_texts: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Add ``toxic``, the lower of a term's distinct left and right context counts, and its most frequent ``spelling``."""
    words = toxic_texts.select(F.split("text", " ").alias("words"))
    shifted = (
        F.slice("words", start, F.greatest(F.size("words") - 2, F.lit(0)))
        for start in (1, 2, 3)
    )
    trigrams = words.select(F.inline(F.arrays_zip(*shifted))).toDF(
        "before", "word", "after"
    )
    trigrams = trigrams.withColumn("spelling", _explode_terms("word")).withColumn(
        "term", _fold_column("spelling")
    )
    n_contexts = (
        F.count_distinct(_fold_column("word"), _fold_column(side))
        for side in ("before", "after")
    )
    by_term = trigrams.join(candidates, "term").groupBy(*candidates.columns)
    return by_term.agg(
        F.least(*n_contexts).alias("toxic"),
        F.mode("spelling", deterministic=True).alias("spelling"),
    )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Compute the log-likelihood ratio of a term's observed toxic rate against the corpus base rate."""
    total = F.col("toxic") + F.col("clean")
    classes = (F.col("toxic"), base_rate), (F.col("clean"), 1 - base_rate)
    return sum(
        F.coalesce(count * F.log(F.try_divide(count, total * prior)), F.lit(0.0))
        for count, prior in classes
    )


def _specificity_order() -> list[Column]:
    """Return tie-breaking sort keys: longer terms first, and a whole word before its stem."""
    return [F.length(F.btrim("term", F.lit("*"))).desc(), F.col("term")]


def _drop_redundant_terms(ranked_rows: list[Row]) -> list[Row]:
    """Drop each term that is a stem of a higher-ranked term, or has a higher-ranked term as its stem."""
    selected_rows = []
    selected_terms = set()
    covered_stems = set()
    for row in ranked_rows:
        word = row.term.rstrip("*")
        stems = {f"{word[:length]}*" for length in range(_STEM_LENGTHS[1] + 1)}
        if row.term not in covered_stems and selected_terms.isdisjoint(stems):
            selected_rows.append(row)
            selected_terms.add(row.term)
            covered_stems |= stems
    return selected_rows


def _best_threshold(evidence: np.ndarray, labels: np.ndarray) -> float | None:
    """Return the midpoint of adjacent evidence values that misclassifies the fewest texts, or None if nothing matched."""
    unique_values, value_indices = np.unique(
        np.append(evidence, 0.0), return_inverse=True
    )
    if len(unique_values) == 1:
        return None
    error_deltas = np.bincount(
        value_indices[:-1], 2.0 * labels - 1, len(unique_values)
    ).cumsum()
    best_index = error_deltas[:-1].argmin()
    return float(unique_values[best_index] + unique_values[best_index + 1]) / 2
