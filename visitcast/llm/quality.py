"""Quality filtering with weak supervision.

Each labeling rule votes good or bad on a document, or abstains. No ground truth is needed: expectation-maximisation
estimates each rule's accuracy on good and bad documents from the agreement between rules (Dawid and Skene, 1979).
Documents are classified by their posterior probability of being good, so one unreliable rule cannot reject them alone.

The model is fitted on all documents, but only the counts per vote pattern are collected: at most 3 ** len(rules) rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from visitcast.llm.documents import TEXT, document_id, row_struct, sanitize_text
from visitcast.llm.text_signals import with_text_signals
from visitcast.scratch import stage_to_parquet

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Smoothing prior for every estimate: a document pseudo-count and the rule accuracy assumed on those documents.
_PRIOR_DOCUMENTS = 5.0
_PRIOR_ACCURACY = 0.8
_MAX_ITERATIONS = 500


class LabelingRule(NamedTuple):
    """A SQL ``measure`` over the text signals, with conditions for voting good or bad. Abstains if neither holds."""

    name: str
    measure: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return ``GOOD``, ``BAD`` or ``ABSTAIN``. Always abstain on very short texts, where ratios are unreliable."""
        return (
            when(col("n_words") < MIN_WORDS, ABSTAIN)
            .when(expr(f"({self.measure}) {self.bad}"), BAD)
            .when(expr(f"({self.measure}) {self.good}"), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabelingRule("symbols", "n_symbols / n_words", good="<= 0.02", bad=">= 0.1"),
    LabelingRule("plain_words", "n_plain_words / n_words", good=">= 0.9", bad="< 0.75"),
    LabelingRule(
        "word_length",
        "word_chars / n_words",
        good="BETWEEN 4 AND 7.5",
        bad="NOT BETWEEN 3 AND 10",
    ),
    LabelingRule(
        "function_words",
        "n_short_words / n_words",
        good="BETWEEN 0.25 AND 0.6",
        bad="< 0.1",
    ),
    LabelingRule(
        "sentences",
        "n_sentence_ends / n_words",
        good="BETWEEN 0.04 AND 0.4",
        bad="< 0.01",
    ),
    LabelingRule("shouting", "n_upper_words / n_words", good="<= 0.05", bad=">= 0.3"),
    LabelingRule("repeated_lines", "n_dup_lines / n_lines", good="<= 0.1", bad="> 0.3"),
    LabelingRule(
        "repeated_passages", "n_repeat_words / n_words", good="<= 0.1", bad="> 0.3"
    ),
    LabelingRule("stutter", "n_stutters / n_words", good="<= 0.05", bad=">= 0.2"),
    LabelingRule(
        "dominant_word", "n_top_word / n_words", good="<= 0.12", bad=">= 0.25"
    ),
    LabelingRule(
        "variety", "ln(n_distinct_words) / ln(n_words)", good=">= 0.88", bad="< 0.8"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of the good class and each rule's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of good and per-rule vote weights, clipped so no vote favours the other class."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            good_weights.clip(min=0),
            bad_weights.clip(max=0),
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior, good_weights, bad_weights = self.log_odds()
        evidence = (
            when(votes[i] == GOOD, good_weight)
            .when(votes[i] == BAD, bad_weight)
            .otherwise(0.0)
            for i, (good_weight, bad_weight) in enumerate(
                zip(good_weights.tolist(), bad_weights.tolist())
            )
        )
        return 1 / (1 + exp(-sum(evidence, lit(prior))))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run expectation-maximisation over distinct vote ``patterns``, weighted by their document ``counts``."""
    good_votes = (patterns == GOOD).astype(float)
    bad_votes = (patterns == BAD).astype(float)

    def smooth_ratio(successes: np.ndarray, total: np.ndarray) -> np.ndarray:
        return (successes + _PRIOR_DOCUMENTS * _PRIOR_ACCURACY) / (
            total + _PRIOR_DOCUMENTS
        )

    # Halve the initial posterior for each bad vote. This determines which latent class is the good one.
    posterior = 0.5 ** bad_votes.sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        model = LabelModel(
            float(smooth_ratio(good_counts.sum(), counts.sum())),
            smooth_ratio(
                good_counts @ good_votes, good_counts @ (good_votes + bad_votes)
            ),
            smooth_ratio(bad_counts @ bad_votes, bad_counts @ (good_votes + bad_votes)),
        )
        prior, good_weights, bad_weights = model.log_odds()
        previous = posterior
        posterior = 1 / (
            1 + np.exp(-(prior + good_votes @ good_weights + bad_votes @ bad_weights))
        )
        if np.allclose(posterior, previous, rtol=0, atol=1e-9):
            break
    return model


def fit_label_model(
    signals: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on every row of a DataFrame of text signals."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"Give 1 to {MAX_RULES} rules, so that their patterns of votes fit in memory"
        )
    pattern_counts = sorted(signals.groupBy(_votes(rules)).count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(rules)
    )
    return estimate_accuracies(
        patterns, np.array([count for _, count in pattern_counts], float)
    )


def assess_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, text signals, ``votes``, ``quality_probability``, ``base_failed`` and ``kept`` per input row.

    A text fails the base check if it has fewer than 20 words (including null or empty text) or more than 30% of its
    words are in repeated n-grams. Other texts are kept if their probability is at least ``threshold``. Duplicate rows
    each contribute votes and get the same result. Null ids are preserved, and empty input produces an empty result.
    """
    signals = stage_to_parquet(
        with_text_signals(docs.select(document_id(), sanitize_text())), "signals"
    )
    return _with_quality_labels(
        signals, fit_label_model(signals, rules), rules, threshold
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the full rows that :func:`assess_quality` keeps. Signals are computed twice to avoid shuffling text."""
    model = fit_label_model(
        with_text_signals(docs.select(document_id(), sanitize_text())), rules
    )
    row_without_text = row_struct(docs).withField(TEXT, lit("")).alias("row")
    signals = with_text_signals(
        docs.select(row_without_text, sanitize_text()), keep_text=True
    )
    filtered = _with_quality_labels(signals, model, rules, threshold).filter("kept")
    return filtered.select(col("row").withField(TEXT, col(TEXT)).alias("row")).select(
        "row.*"
    )


def _votes(rules: Sequence[LabelingRule]) -> Column:
    return array(*(rule.vote() for rule in rules))


def _with_quality_labels(
    signals: DataFrame,
    model: LabelModel,
    rules: Sequence[LabelingRule],
    threshold: float,
) -> DataFrame:
    num_words = col("n_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    )
    return (
        signals.withColumns({"votes": _votes(rules), "base_failed": base_failed})
        .withColumn("quality_probability", model.probability(col("votes")))
        .withColumn(
            "kept", ~col("base_failed") & (col("quality_probability") >= threshold)
        )
    )
