"""Quality filtering by weak supervision, implemented entirely in Spark SQL.

Each rule votes a document good or bad, or abstains. No labels are needed: expectation-maximisation (EM) estimates each
rule's accuracy on good and bad documents from the agreement between rules across the corpus. Documents are then
classified by their posterior probability of being good, so a single unreliable negative vote does not drop a document,
as it would if all rules had to pass. See Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using
the EM Algorithm" (1979).

The texts are scanned once. EM runs on the counts of distinct vote patterns, of which there are at most 3 ** rules.
Duplicates are not independent evidence: one heavily duplicated low-quality text would dominate the bad class and let
all other kinds pass. Rows are therefore deduplicated on ``family`` and ``votes`` before fitting.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authsift.llm.tables import stored
from authsift.llm.text_measures import compute_text_metrics
from authsift.session import cached

GOOD, ABSTAIN, BAD = 1, 0, -1
BASE_FILTER_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
PATTERNS_PER_TASK = 50_000


@dataclass(frozen=True)
class QualityRule:
    """A labelling function on ``measure``, a SQL expression over the columns of ``compute_text_metrics``.

    It abstains if neither the ``good`` nor the ``bad`` condition holds, if the measure is null, or if the text has
    fewer than ``min_words`` words.
    """

    name: str
    measure: str
    good: str
    bad: str
    min_words: int = 1

    def vote(self) -> Column:
        return (
            F.when(F.col("n_words") < self.min_words, ABSTAIN)
            .when(F.expr(f"({self.measure}) {self.bad}"), BAD)
            .when(F.expr(f"({self.measure}) {self.good}"), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("length", "n_words", ">= 50", "< 10", min_words=0),
    QualityRule(
        "word_length",
        "word_chars / n_words",
        "BETWEEN 3 AND 10",
        "NOT BETWEEN 2 AND 14",
    ),
    QualityRule("symbols", "n_symbols / n_words", "< 0.02", "> 0.1"),
    QualityRule("mark_runs", "n_mark_runs / n_words", "< 0.02", "> 0.2"),
    QualityRule("letters", "n_non_letters / word_chars", "< 0.1", "> 0.25"),
    QualityRule("letter_words", "n_letter_words / n_words", "> 0.9", "< 0.8"),
    QualityRule("capitals", "n_capitals / word_chars", "< 0.1", "> 0.4"),
    QualityRule(
        "stop_words", "n_stop_words / n_words", "> 0.08", "< 0.02", min_words=30
    ),
    QualityRule(
        "vocabulary", "n_distinct_words / sqrt(n_words)", "> 3", "< 2", min_words=10
    ),
    QualityRule(
        "repeated_words", "n_repeat_words / n_words", "< 0.05", "> 0.2", min_words=10
    ),
    QualityRule(
        "repeated_lines",
        "if(n_lines > 2, n_dup_lines / n_lines, NULL)",
        "< 0.1",
        "> 0.3",
    ),
    QualityRule(
        "sentence_ends",
        "if(n_lines > 2, n_sentence_lines / n_lines, NULL)",
        "> 0.5",
        "< 0.12",
    ),
)


class RuleAccuracy(NamedTuple):
    """The accuracy of a rule's votes on good documents and on bad documents."""

    on_good: float
    on_bad: float


# The priors assume that most documents are good, that rules rarely reject good documents, and that each rule detects
# only some kinds of low-quality text. They act as pseudo-counts of a few documents, so no rate reaches 0 or 1.
PRIOR_GOOD_FRACTION = 0.8
PRIOR_ACCURACY = RuleAccuracy(0.95, 0.5)
PRIOR_WEIGHT = 10


@dataclass(frozen=True)
class LabelModel:
    """A label model that assumes votes are independent given the true label, and abstentions are uninformative."""

    good_share: float
    accuracies: tuple[RuleAccuracy, ...]

    def posterior(self, votes_col: str = "votes") -> Column:
        """Return the probability that a document is good, given its votes."""
        weights = [
            [math.log((1 - good) / bad), 0, math.log(good / (1 - bad))]
            for good, bad in self.accuracies
        ]
        weight_table = F.from_json(F.lit(str(weights)), "array<array<double>>")
        log_ratios = F.zip_with(
            weight_table, votes_col, lambda rule_weights, vote: rule_weights[vote - BAD]
        )
        prior_log_odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        return 1 / (
            1
            + F.exp(
                -F.aggregate(
                    log_ratios, prior_log_odds, lambda acc, weight: acc + weight
                )
            )
        )

    def distance(self, other: "LabelModel") -> float:
        rate_pairs = [
            (self.good_share, other.good_share),
            *zip(sum(self.accuracies, ()), sum(other.accuracies, ())),
        ]
        return max(abs(rate - other_rate) for rate, other_rate in rate_pairs)


class QualityAssessment(NamedTuple):
    documents: DataFrame
    model: LabelModel


def assess_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> QualityAssessment:
    """Fit a label model and compute each row's text metrics, ``votes``, ``quality``, ``base_failed`` and ``kept``.

    A document is kept if its quality is at least ``threshold``, unless it fails the base filter: it has fewer than ten
    words, or over 20% of its words are in repeated n-grams. Null and empty texts are therefore never kept. Each text is
    processed in full by the task that reads it, regardless of length. Duplicate rows and rows with a null id are scored
    like any other, and other columns are ignored. Empty input returns no rows and the initial model.
    """
    votes_df = _with_votes(stored(compute_text_metrics(docs), "text-measures"), rules)
    model = fit_label_model(votes_df.select("family", "votes").distinct(), len(rules))
    return QualityAssessment(_with_predictions(votes_df, model, threshold), model)


def drop_low_quality(
    docs: DataFrame,
    model: LabelModel,
    rules: Sequence[QualityRule] = RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows, with all columns, that ``assess_quality`` would keep given a model fit on the same ``rules``.

    Each row is scored on its text alone, with no shuffle, so a fitted model also applies to new tables and streams.
    """
    metrics_df = compute_text_metrics(
        docs.select(F.struct("*").alias("row"), "text"), keep="row"
    )
    # The generator acts as an optimizer barrier, so metrics are not recomputed for every reference in the filter.
    computed_once = metrics_df.select(F.inline(F.array(F.struct("*"))))
    return (
        _with_predictions(_with_votes(computed_once, rules), model, threshold)
        .filter("kept")
        .select("row.*")
    )


def summarize_rules(
    assessment: QualityAssessment, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return one row per ``rule`` with its vote counts over all rows and its estimated accuracy, for rule tuning.

    ``overruled`` counts the documents kept despite the rule's negative vote, which would be dropped if all rules had to
    pass. An assessment with no documents returns no rows.
    """
    rule_structs = (
        F.struct(
            F.lit(rule.name).alias("rule"),
            *(F.lit(rate).alias(name) for name, rate in rates._asdict().items()),
        )
        for rule, rates in zip(rules, assessment.model.accuracies, strict=True)
    )
    vote = F.col("vote")
    conditions = {
        "good_votes": vote == GOOD,
        "bad_votes": vote == BAD,
        "abstentions": vote == ABSTAIN,
    }
    conditions["overruled"] = (vote == BAD) & F.col("kept")
    votes_df = assessment.documents.selectExpr(
        "kept", "posexplode(votes) AS (number, vote)"
    )
    vote_counts = votes_df.groupBy("number").agg(
        *(F.count_if(cond).alias(name) for name, cond in conditions.items())
    )
    return vote_counts.withColumn(
        "own", F.get(F.array(*rule_structs), "number")
    ).select("own.*", *conditions)


def fit_label_model(
    votes_df: DataFrame, n_rules: int, tolerance: float = 1e-4, max_steps: int = 100
) -> LabelModel:
    """Fit the model to the ``votes`` column with EM, iterating until no rate changes by more than ``tolerance``."""
    model = LabelModel(PRIOR_GOOD_FRACTION, (PRIOR_ACCURACY,) * n_rules)
    pattern_counts = stored(votes_df.groupBy("votes").count(), "vote-patterns")
    with cached(
        pattern_counts.repartition(pattern_counts.count() // PATTERNS_PER_TASK + 1)
    ) as patterns:
        for _ in range(max_steps):
            previous, model = model, _run_em_step(model, patterns)
            if model.distance(previous) <= tolerance:
                break
    return model


def _with_votes(metrics_df: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    return metrics_df.withColumn("votes", F.array(*(rule.vote() for rule in rules)))


def _with_predictions(
    votes_df: DataFrame, model: LabelModel, threshold: float
) -> DataFrame:
    scored = votes_df.withColumns(
        {"quality": model.posterior(), "base_failed": F.expr(BASE_FILTER_FAILED)}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def _run_em_step(model: LabelModel, patterns: DataFrame) -> LabelModel:
    """Run one EM iteration: compute expected good and bad counts per vote pattern, then re-estimate the rates."""
    expected_counts = patterns.withColumn(
        "good", F.col("count") * model.posterior()
    ).selectExpr("good", "count - good AS bad", "posexplode(votes) AS (rule, vote)")

    def estimate_rate(numerator: str, denominator: str, prior: float) -> Column:
        return F.expr(
            f"(sum({numerator}) + {PRIOR_WEIGHT * prior}) / (sum({denominator}) + {PRIOR_WEIGHT})"
        )

    rates = expected_counts.groupBy("rule").agg(
        estimate_rate("good", "good + bad", PRIOR_GOOD_FRACTION).alias("good_share"),
        estimate_rate(
            f"good * int(vote = {GOOD})", "good * abs(vote)", PRIOR_ACCURACY.on_good
        ).alias("on_good"),
        estimate_rate(
            f"bad * int(vote = {BAD})", "bad * abs(vote)", PRIOR_ACCURACY.on_bad
        ).alias("on_bad"),
    )
    rows = sorted(rates.collect())
    # Clamp accuracy at chance level: a rule may be uninformative, but its votes are never inverted.
    accuracies = tuple(
        RuleAccuracy(row.on_good, max(row.on_bad, 1 - row.on_good)) for row in rows
    )
    return LabelModel(rows[0].good_share, accuracies) if rows else model
