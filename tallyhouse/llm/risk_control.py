"""Calibrate rule cutoffs so that the false rejection rate is bounded in each stratum.

See Angelopoulos et al., "Learn then Test" (2021). Each rule's candidate cutoffs are fixed before
any label is seen. They are tested from most lenient to strictest with an exact binomial test of the
null hypothesis "the false rejection rate exceeds the rule's budget", stopping at the first that
cannot be certified. Fixed-sequence testing needs no multiple-testing correction, and a Bonferroni
correction covers the rules and strata. The bound therefore holds for all certified cutoffs
simultaneously at the stated confidence level, so any of them may be selected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, exp, lgamma, log, log1p, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    when,
)

from tallyhouse.llm.corpus import stored
from tallyhouse.operators.joins import lookup_join

POOLED_STRATUM = "pooled"
NUM_CANDIDATES = 40


@dataclass(frozen=True)
class Rule:
    """A threshold rule on ``score``, a SQL expression.

    Rejects rows that score above the cutoff if ``lax > strict``, and below it otherwise.
    ``share`` is the rule's relative weight when the risk budget is split across rules.
    """

    name: str
    score: str
    lax: float
    strict: float
    share: float = 1.0

    def candidates(self) -> list[float]:
        return np.geomspace(self.lax, self.strict, NUM_CANDIDATES).tolist()

    def rejects(self, cutoff: Column) -> Column:
        """Return the rejection predicate, which is false if the score or the cutoff is null."""
        score = expr(self.score)
        return coalesce(
            score > cutoff if self.lax > self.strict else score < cutoff, lit(False)
        )


@dataclass(frozen=True)
class Risk:
    """A risk budget: the maximum false rejection ``rate`` per stratum, at confidence ``1 - doubt``."""

    rate: float = 0.05
    doubt: float = 0.1

    def part(self, share: float, n_strata: int) -> "Risk":
        """Return the risk budget for one rule in one of ``n_strata`` strata."""
        return Risk(self.rate * share, self.doubt * share / max(n_strata, 1))

    def fewest_trials(self) -> int:
        """Return the minimum number of good rows needed to certify a cutoff that rejects none."""
        return ceil(log(self.doubt) / log1p(-self.rate))

    def is_met(self, errors: int, trials: int) -> bool:
        """Return whether the Clopper-Pearson upper bound on the error rate is within ``rate``."""
        return (
            errors < trials * self.rate
            and binomial_tail(errors, trials, self.rate) <= self.doubt
        )


def binomial_tail(errors: int, trials: int, rate: float) -> float:
    """Return the binomial CDF ``P(X <= errors)``, where ``errors`` must be below the mean."""
    log_coefficient = (
        lgamma(trials + 1) - lgamma(errors + 1) - lgamma(trials - errors + 1)
    )
    pmf = exp(log_coefficient + errors * log(rate) + (trials - errors) * log1p(-rate))
    # Terms more than 40 standard deviations further into the tail underflow in double precision.
    counts = np.arange(errors, max(0, errors - 40 * ceil(sqrt(trials * rate))), -1)
    ratios = counts * (1 - rate) / ((trials - counts + 1) * rate)
    return pmf * (1 + np.cumprod(ratios).sum())


def calibrate(
    holdout: DataFrame, rules: Sequence[Rule], risk: Risk = Risk()
) -> DataFrame:
    """Return ``group, stratum, cutoffs`` (a map by rule name) for groups with a certified cutoff.

    Each group is its own stratum, except that groups with too few good rows to certify any cutoff
    are merged into ``POOLED_STRATUM``, where the bound holds only in aggregate. For each rule, the
    certified cutoff with the highest accuracy is selected. A rule is omitted if no certified cutoff
    improves accuracy.

    :param holdout: independent rows with ``group``, ``is_good`` and the columns the rules use.
    """
    shares = {
        rule.name: rule.share / sum(rule.share for rule in rules) for rule in rules
    }
    candidates = {rule.name: rule.candidates() for rule in rules}
    label_counts = stored(_count_labels_by_step(holdout, rules))
    grouped_counts = label_counts.where(col("rule") == rules[0].name).groupBy("group")
    min_good_rows = risk.part(
        max(shares.values()), grouped_counts.count().count()
    ).fewest_trials()
    stratum = when(F.sum("good") >= min_good_rows, col("group")).otherwise(
        POOLED_STRATUM
    )
    strata = stored(grouped_counts.agg(stratum.alias("stratum")))
    n_strata = strata.select("stratum").distinct().count()

    def select_cutoff(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        stratum, rule = key
        cumulative_good, cumulative_bad = (
            np.bincount(counts["passed"], counts[label], NUM_CANDIDATES + 1)
            .cumsum()
            .astype(np.int64)
            for label in ("good", "bad")
        )
        best_index = _best_safe_step(
            cumulative_good, cumulative_bad, risk.part(shares[rule], n_strata)
        )
        rows = (
            []
            if best_index is None
            else [(stratum, rule, candidates[rule][best_index])]
        )
        return pd.DataFrame(rows, columns=["stratum", "rule", "cutoff"])

    cutoffs = (
        label_counts.join(strata, "group")
        .groupBy("stratum", "rule", "passed")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .groupBy("stratum", "rule")
        .applyInPandas(select_cutoff, "stratum string, rule string, cutoff double")
        .groupBy("stratum")
        .agg(map_from_entries(collect_list(struct("rule", "cutoff"))).alias("cutoffs"))
    )
    return stored(
        lookup_join(strata, cutoffs, ["stratum"]).select("group", "stratum", "cutoffs")
    )


def _count_labels_by_step(holdout: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count good and bad rows by group, rule and number of candidate cutoffs passed."""

    def count_passed(rule: Rule) -> Column:
        count = size(
            F.filter(lit(rule.candidates()), lambda cutoff: ~rule.rejects(cutoff))
        )
        return struct(lit(rule.name).alias("rule"), count.alias("passed"))

    return (
        holdout.select("group", "is_good", inline(array(*map(count_passed, rules))))
        .groupBy("group", "rule", "passed")
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad"))
    )


def _best_safe_step(
    cumulative_good: np.ndarray, cumulative_bad: np.ndarray, risk: Risk
) -> int | None:
    """Return the index of the best certified cutoff, or None if none improves accuracy.

    Both arrays hold the number of rows rejected by each candidate, followed by the total.
    """
    n_certified = 0
    while n_certified < NUM_CANDIDATES and risk.is_met(
        int(cumulative_good[n_certified]), int(cumulative_good[-1])
    ):
        n_certified += 1
    gains = (cumulative_bad - cumulative_good)[:n_certified]
    if gains.max(initial=0) == 0:
        return None
    # Break ties with the middle cutoff to leave a margin on both sides.
    best_indices = np.flatnonzero(gains == gains.max())
    return int(best_indices[len(best_indices) // 2])
