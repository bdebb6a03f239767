"""Quality filtering by weak supervision, using only native Spark SQL expressions.

Each rule (labeling function) votes for or against a document, or abstains. There are no
ground-truth labels: expectation-maximisation estimates each rule's accuracy from the agreement
between rules across the corpus (Dawid and Skene, 1979). A document is kept if it is more likely
good than bad under the fitted model, so a single negative vote does not necessarily reject it.

Bad documents are modeled as several latent classes, each detected by different rules. With a
single class, one dominant type of bad document would cause the others to be classified as good.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from mapseam.llm.documents import SPACE, WORD, row_key, select_texts, drop_rejected
from mapseam.sources.scratch import stage

WINDOW_WORDS = 5
# Hard filter: reject documents that are too short or too repetitive, regardless of votes.
BASE_FAILURE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
# The model is fitted on one count per vote pattern; there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12
# Priors for the good share, detection rate and false positive rate, and their pseudo-count weight.
_PRIOR_GOOD = 0.8
_PRIOR_CATCH = 0.3
_PRIOR_ALARM = 0.01
_PRIOR_VOTES = 20
# Each rule is initialized with its own class of bad documents, which it detects at this rate.
_PRIOR_DETECTION_RATE = 0.9
# Lower bound on a rule's estimated error rate, regardless of corpus size.
_MIN_ERROR_RATE = 0.002
# Any rule may detect any bad class, so an isolated vote is better explained as a false positive.
_MIN_DETECTION_RATE = 0.1


class Rule(NamedTuple):
    """A SQL expression over ``text_measures``, with the predicates for a good and a bad vote."""

    name: str
    measure: str
    good: str
    bad: str

    @property
    def vote(self) -> str:
        """SQL for the vote: 1 if good, -1 if bad, and 0 (abstain) if neither or the measure is null."""
        value = self.measure
        return f"CASE WHEN {value} {self.bad} THEN -1 WHEN {value} {self.good} THEN 1 ELSE 0 END"


def _smoothed_ratio(numerator: str, denominator: str, pseudo_count: int) -> str:
    """Build SQL for an additively smoothed ratio, so one numeric token cannot fail a short text."""
    return (
        f"({numerator} + {pseudo_count}) / (nullif({denominator}, 0) + {pseudo_count})"
    )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", "<= 0.02", "> 0.1"),
    Rule(
        "letters", _smoothed_ratio("n_letters", "word_chars", 100), ">= 0.9", "< 0.75"
    ),
    Rule(
        "words with a letter",
        _smoothed_ratio("n_letter_words", "n_words", 10),
        ">= 0.9",
        "< 0.7",
    ),
    Rule("capitals", "try_divide(n_capitals, n_letters)", "<= 0.15", "> 0.5"),
    Rule("digits", "try_divide(n_digits, word_chars)", "<= 0.1", "> 0.5"),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", "<= 0.05", "> 0.3"),
    Rule(
        "word size",
        "try_divide(word_chars, n_words)",
        "BETWEEN 3 AND 7",
        "NOT BETWEEN 2 AND 12",
    ),
    Rule("repeated lines", "try_divide(n_dup_lines, n_lines)", "<= 0.1", "> 0.4"),
    Rule("repeated phrases", "try_divide(n_repeat_words, n_words)", "<= 0.05", "> 0.4"),
    Rule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        ">= 0.85",
        "< 0.7",
    ),
    Rule("finished lines", "try_divide(n_finished_lines, n_lines)", ">= 0.8", "< 0.2"),
)


class LabelModel(NamedTuple):
    """Label model parameters. ``shares`` holds the class priors: good first, then each bad class.

    ``objections[class, rule]`` is the probability of a negative vote when the rule does not abstain.
    """

    shares: np.ndarray
    objections: np.ndarray

    @property
    def good_share(self) -> float:
        """The estimated fraction of documents that are good."""
        return float(self.shares[0])

    @property
    def alarm(self) -> np.ndarray:
        """Each rule's false positive rate on good documents."""
        return self.objections[0]

    @property
    def catch(self) -> np.ndarray:
        """Each rule's detection rate, as a weighted average over the bad classes."""
        return np.average(self.objections[1:], axis=0, weights=self.shares[1:])

    def probability(self) -> str:
        """Build SQL for the posterior probability that a document is good, given its ``votes``.

        A rule that performs worse than chance on a class is ignored for it rather than inverted.
        """
        fpr = self.alarm
        tpr = np.maximum(self.objections[1:], self.alarm)
        likelihood_ratios = np.dstack(
            [tpr / fpr, np.ones_like(tpr), (1 - tpr) / (1 - fpr)]
        )
        class_structs = ", ".join(
            f"named_struct('odds', {_to_sql_literal(share / self.good_share)}, 'factors', {_to_sql_literal(ratios)})"
            for share, ratios in zip(self.shares[1:], likelihood_ratios)
        )
        vote_ratios = (
            "zip_with(votes, kind.factors, (vote, factors) -> factors[vote + 1])"
        )
        odds = f"aggregate({vote_ratios}, kind.odds, (odds, factor) -> odds * factor)"
        return f"1 / aggregate(array({class_structs}), 1D, (total, kind) -> total + {odds})"


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Score each row, returning its ``text_measures`` plus ``votes, p_good, base_failed, kept``.

    A row is kept if it passes the hard filter and ``p_good`` is at least ``threshold``. Null
    or empty text has no words, so all rules abstain and it fails the hard filter. Duplicate
    rows are each counted and get the same result. Ids, null or not, and other columns do not
    affect the score, and empty input returns no rows. Texts of any length are read once, in
    full, and are not shuffled.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be between 1 and {MAX_RULES} rules")
    votes_expr = f"array({', '.join(rule.vote for rule in rules)}) AS votes"
    votes_df = stage(text_measures(docs)).selectExpr("*", votes_expr)
    pattern_counts = {
        tuple(pattern): count
        for pattern, count in votes_df.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))
    return votes_df.selectExpr(
        "*", f"{model.probability()} AS p_good", f"{BASE_FAILURE} AS base_failed"
    ).selectExpr("*", f"NOT base_failed AND p_good >= {threshold!r}D AS kept")


def drop_low_quality(docs: DataFrame, **options: object) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns."""
    return drop_rejected(
        docs, assess_quality(docs, **options).filter("NOT kept").select("row_key")
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], rule_count: int
) -> LabelModel:
    """Fit the label model by expectation-maximisation on document counts per vote pattern."""
    votes = np.array(sorted(pattern_counts)).reshape(-1, rule_count)
    doc_counts = np.array(
        [pattern_counts[pattern] for pattern in sorted(pattern_counts)]
    )
    neg_votes = (votes < 0).astype(float)
    pos_votes = (votes > 0).astype(float)
    detection_rates = np.where(np.eye(rule_count), _PRIOR_DETECTION_RATE, _PRIOR_CATCH)
    model = prior = LabelModel(
        np.r_[_PRIOR_GOOD, np.full(rule_count, (1 - _PRIOR_GOOD) / rule_count)],
        np.vstack([np.full(rule_count, _PRIOR_ALARM), detection_rates]),
    )
    min_rates = np.r_[_MIN_ERROR_RATE, np.full(rule_count, _MIN_DETECTION_RATE)][
        :, None
    ]
    while True:
        log_likelihood = neg_votes @ np.log(model.objections.T) + pos_votes @ np.log1p(
            -model.objections.T
        )
        joint = model.shares * np.exp(log_likelihood)
        expected_counts = joint.T * doc_counts / joint.sum(axis=1)
        shares = _smoothed_rate(
            expected_counts.sum(axis=1), doc_counts.sum(), prior.shares
        )
        rates = _smoothed_rate(
            expected_counts @ neg_votes,
            expected_counts @ (neg_votes + pos_votes),
            prior.objections,
        )
        previous = model
        model = LabelModel(shares, rates.clip(min_rates, 1 - _MIN_ERROR_RATE))
        delta = (
            abs(shares - previous.shares)
            + shares * abs(model.objections - previous.objections).T
        )
        if delta.max() < 1e-6:
            return model


def text_measures(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, row_key`` and the counts used by the rules, computed over the full text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by repeated 5-grams, including their first occurrence.
    """
    df = select_texts(docs, row_key(docs)).selectExpr(
        "doc_id",
        "row_key",
        f"regexp_extract_all(text, r'{WORD}', 0) AS words",
        f"filter(split(text, '\\n'), line -> line RLIKE r'[^{SPACE}]') AS lines",
    )
    # Most characters are lowercase letters, so strip them once and count over the remainder.
    rare_chars_expr = r"regexp_replace(concat_ws('', words), r'[\p{Ll}\p{Lo}\p{Lm}\p{M}]+', '') AS rare"
    df = _with_repeated_windows(df).selectExpr("*", rare_chars_expr)

    def count_rare_chars(char_class: str) -> str:
        return f"length(regexp_replace(rare, r'[^{char_class}]+', ''))"

    char_count = "length(concat_ws('', words))"
    uppercase_count = count_rare_chars(r"\p{L}")
    line_end_pattern = rf"[.!?:…。！？][\x22\x27\p{{Pe}}\p{{Pf}}{SPACE}]*+\z"
    non_overlapping_lengths = f"transform(repeated, (at, n) -> least({WINDOW_WORDS}, get(repeated, n + 1) - at))"
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": char_count,
        "n_symbols": count_rare_chars("#*$%&|<>"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"aggregate({non_overlapping_lengths}, 0, (total, more) -> total + more)",
        "n_lines": "size(lines)",
        "n_finished_lines": f"size(filter(lines, line -> line RLIKE r'{line_end_pattern}'))",
        "n_distinct_words": "size(array_distinct(words))",
        "n_letter_words": (
            r"size(filter(words, word -> ascii(word) BETWEEN 97 AND 122 OR word RLIKE r'\p{L}'))"
        ),
        "n_letters": f"{char_count} - length(rare) + {uppercase_count}",
        "n_capitals": uppercase_count,
        "n_digits": count_rare_chars(r"\p{Nd}"),
        "n_exclamations": count_rare_chars("!"),
    }
    return df.selectExpr(
        "doc_id",
        "row_key",
        *(f"bigint({sql}) AS {name}" for name, sql in count_exprs.items()),
    )


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add a ``repeated`` column with the sorted start indices of all repeated word n-grams.

    Most texts have none, so a hash check runs first to avoid the sort.
    """
    ngram_words = ", ".join(
        ["word", *(f"words[at + {n}]" for n in range(1, WINDOW_WORDS))]
    )
    ngram_count = f"greatest(size(words) - {WINDOW_WORDS - 1}, 0)"

    def map_ngrams(expr: str) -> str:
        return f"transform(slice(words, 1, {ngram_count}), (word, at) -> {expr})"

    may_repeat = f"size(array_distinct({map_ngrams(f'xxhash64({ngram_words})')})) < {ngram_count}"
    ngrams = map_ngrams(
        f"named_struct('phrase', concat_ws(' ', {ngram_words}), 'at', at)"
    )
    has_duplicate = " OR ".join(
        f"one.phrase <=> get(sorted, n + {offset}).phrase" for offset in (-1, 1)
    )
    sorted_expr = f"IF({may_repeat}, sort_array({ngrams}), array()) AS sorted"
    repeated_expr = (
        f"sort_array(filter(sorted, (one, n) -> {has_duplicate}).at) AS repeated"
    )
    return df.selectExpr("*", sorted_expr).selectExpr(*df.columns, repeated_expr)


def _smoothed_rate(
    counts: np.ndarray, total: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    return (counts + _PRIOR_VOTES * prior) / (total + _PRIOR_VOTES)


def _to_sql_literal(values: np.ndarray) -> str:
    return (
        f"array({', '.join(map(_to_sql_literal, values))})"
        if values.ndim
        else f"{float(values)!r}D"
    )
