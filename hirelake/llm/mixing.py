"""Resample a corpus to target domain weights, using soft domain memberships.

A document's expected contribution to a domain is its sampling rate times its token count times its
posterior for that domain. One rate per document is fitted by projected gradient descent on the
squared error against the targets. Each step is a single aggregation over a narrow table and
collects only one total per domain. Only built-in Spark functions are used.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.domains import DomainClassifier
from hirelake.llm.joins import Shortlist, with_row_key
from hirelake.runtime import materialize

log = logging.getLogger(__name__)

STEPS_PER_CHECKPOINT = 8
# Leave headroom in the default mixture size so the scarcest domain's target stays reachable.
MAX_SUPPLY_FRACTION = 0.98


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture and convergence settings.

    ``weights`` sets each domain's share of the tokens; omitted domains get zero. It defaults to the
    current shares raised to the power ``flattening``. ``tokens`` is the total size of the mixture
    and defaults to the largest that ``max_rate`` allows. Rates above 1 upsample documents.
    """

    weights: Mapping[object, float] | None = None
    flattening: float = 0.7
    tokens: float | None = None
    max_rate: float = 1.0
    tolerance: float = 1e-3
    max_steps: int = 100
    seed: int = 0


def compute_mixing_rates(
    documents: DataFrame,
    classifier: DomainClassifier,
    config: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Return (doc_id, n_tokens, domain, posteriors, rate, copies, repeats, row) per document.

    ``domain`` is the most likely domain, with ties broken by name. ``copies`` is a deterministic
    sample with mean ``rate``. Rows with the same id and text collapse into one row, counted in
    ``repeats``, and share one sample; null ids are treated like any other id. A null or empty text
    has no tokens and uniform posteriors. With no domains or no tokens, every rate is 1. Infeasible
    targets are approximated as closely as the rates allow, with a warning. Empty input returns no
    rows.
    """
    memberships = materialize(classifier.memberships(documents))
    rates_df = fit_rates(memberships, classifier.domains, config)
    domain_names = F.lit(list(map(str, classifier.domains))).cast("array<string>")
    top_index = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    uniform_draw = F.pmod(F.xxhash64(F.lit(config.seed), "row"), F.lit(2**32)) / 2**32
    return rates_df.select(
        "row.doc_id",
        "n_tokens",
        F.get(domain_names, top_index).alias("domain"),
        F.map_from_arrays(domain_names, "posteriors").alias("posteriors"),
        "rate",
        F.floor(F.col("rate") + uniform_draw).cast("int").alias("copies"),
        "repeats",
        "row",
    )


def mix_documents(
    documents: DataFrame,
    classifier: DomainClassifier,
    config: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Return each row, with all columns, as many times as `compute_mixing_rates` samples it."""
    resampled = compute_mixing_rates(documents, classifier, config).where("copies != 1")
    joined = Shortlist.of(resampled.select("row", "copies"), "row").join(
        with_row_key(documents), "left"
    )
    return joined.select(
        F.inline(F.array_repeat("document", F.coalesce("copies", F.lit(1))))
    )


def fit_rates(
    memberships: DataFrame, domains: Sequence, config: MixtureConfig
) -> DataFrame:
    """Add a ``rate`` column between 0 and ``max_rate`` to a materialized memberships table.

    Each domain's error is normalized by its available tokens, and each document's update by its
    token count. With this scaling, a step size of 1 never overshoots.
    """
    supply = _compute_expected_tokens(
        memberships.withColumn("rate", F.lit(1.0)), len(domains)
    )
    if not any(supply):
        return memberships.withColumn("rate", F.lit(1.0))
    targets = compute_token_targets(dict(zip(domains, supply)), config)
    rates_df = memberships.withColumn(
        "rate", F.lit(min(sum(targets) / sum(supply), config.max_rate))
    )
    max_error = config.tolerance * sum(targets) / len(targets)
    previous = None
    for step in range(1, config.max_steps + 1):
        expected = _compute_expected_tokens(rates_df, len(domains))
        if _max_abs_diff(expected, targets) <= max_error:
            return rates_df
        if previous and _max_abs_diff(expected, previous) <= max_error / 100:
            break
        errors = [
            (target - current) / (size or 1)
            for target, current, size in zip(targets, expected, supply)
        ]
        updated = F.col("rate") + sum(
            _get_posterior(i) * error for i, error in enumerate(errors)
        )
        projected = F.least(
            F.greatest(updated, F.lit(0.0)), F.lit(float(config.max_rate))
        )
        rates_df = rates_df.withColumn("rate", projected)
        previous = expected
        if step % STEPS_PER_CHECKPOINT == 0:
            rates_df = materialize(rates_df)
    log.warning(
        "the mix has %s tokens of %s, not the wanted %s", expected, domains, targets
    )
    return rates_df


def compute_token_targets(
    supply: Mapping[object, float], config: MixtureConfig
) -> list[float]:
    """Return the target token count for each domain, given its available tokens."""
    weights = config.weights or {
        name: size**config.flattening for name, size in supply.items()
    }
    if min(weights.values()) < 0 or not any(
        weights.get(name) for name in supply if supply[name]
    ):
        raise ValueError(
            "weights must not be negative, and must name a domain that has tokens"
        )
    if unknown := set(weights) - set(supply):
        raise ValueError(f"the classifier does not know the domains {unknown}")
    shares = {name: weights.get(name, 0) / sum(weights.values()) for name in supply}
    max_size = min(
        supply[name] / share for name, share in shares.items() if share and supply[name]
    )
    size = (
        MAX_SUPPLY_FRACTION * config.max_rate * max_size
        if config.tokens is None
        else config.tokens
    )
    return [size * share for share in shares.values()]


def _get_posterior(index: int) -> Column:
    return F.col("posteriors")[index]


def _compute_expected_tokens(rates_df: DataFrame, n_domains: int) -> list[float]:
    sampled_tokens = F.col("rate") * F.col("n_tokens") * F.col("repeats")
    totals = rates_df.agg(
        F.count("*"),
        *(F.sum(sampled_tokens * _get_posterior(i)) for i in range(n_domains)),
    )
    return [total or 0.0 for total in totals.first()[1:]]


def _max_abs_diff(left: Sequence[float], right: Sequence[float]) -> float:
    return max(abs(a - b) for a, b in zip(left, right))
