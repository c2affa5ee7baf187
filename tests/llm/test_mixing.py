"""Tests for domain classification, sampling rate fitting and corpus mixing."""

import numpy as np
import pytest

from hirelake.llm import queries
from hirelake.llm.corpus import read_corpus
from hirelake.llm.domains import DomainClassifier
from hirelake.llm.mixing import (
    MixtureConfig,
    fit_rates,
    mix_documents,
    compute_mixing_rates,
    compute_token_targets,
)
from tests.llm.corpora import make_edge_case_documents, make_corpus, documents, prose
from tests.support import to_multiset, make_df


def make_soft_memberships(spark):
    rng = np.random.default_rng(0)
    rows = zip(
        rng.integers(1, 500, 400).tolist(), rng.dirichlet([1, 0.4, 0.2], 400).tolist()
    )
    memberships_df = make_df(spark, "n_tokens long, posteriors array<double>", rows)
    return memberships_df.selectExpr("*", "1 AS repeats")


def expected_tokens(rows: list) -> np.ndarray:
    return sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in rows)


def test_rates_meet_token_targets_with_soft_membership(spark):
    config = MixtureConfig(
        {"a": 1, "b": 1, "c": 1}, tokens=30_000, max_rate=2, tolerance=0.005
    )
    rows = fit_rates(make_soft_memberships(spark), "abc", config).collect()
    assert expected_tokens(rows) == pytest.approx([10_000] * 3, rel=0.005)
    assert min(row.rate for row in rows) == 0 and max(row.rate for row in rows) <= 2


def test_unreachable_targets_cap_rates_and_log_warning(spark, caplog):
    rows = fit_rates(
        make_soft_memberships(spark), "abc", MixtureConfig(tokens=10**9)
    ).collect()
    assert {row.rate for row in rows} == {1} and "not the wanted" in caplog.text


@pytest.mark.parametrize("weights", [{"a": -1, "b": 2}, {"a": 0}, {"a": 1, "z": 1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        compute_token_targets({"a": 10, "b": 10}, MixtureConfig(weights))


def test_classifies_and_rebalances_sample_corpus(spark, data_dir):
    rows = queries.mixture_rates(spark, data_dir).join(
        read_corpus(spark, data_dir), "doc_id"
    )
    rows = rows.collect()
    assert np.mean([row.domain == row.lang for row in rows]) > 0.97
    domains = list(rows[0].posteriors)
    tokens = np.array(
        [[row.n_tokens * row.posteriors[name] for name in domains] for row in rows]
    )
    actual = np.array([row.rate for row in rows]) @ tokens
    expected = tokens.sum(0) ** 0.7
    assert actual / actual.sum() == pytest.approx(expected / expected.sum(), abs=1e-3)
    assert np.mean([row.copies - row.rate for row in rows]) == pytest.approx(
        0, abs=0.04
    )


def test_upsamples_rare_source_and_downsamples_common_source(spark, as_if_large):
    docs = [(i, prose(i, 20, "ab"), None, "web") for i in range(900)]
    docs += [(i, prose(i, 20, "yz"), None, "books") for i in range(900, 1_000)]
    docs = documents(spark, docs)
    classifier = DomainClassifier.train(docs, "source", examples_per_domain=50)
    config = MixtureConfig({"web": 1, "books": 1}, tokens=12_000, max_rate=4)
    source_counts = to_multiset(mix_documents(docs, classifier, config), "source")
    assert [source_counts["web",], source_counts["books",]] == pytest.approx(
        [300, 300], rel=0.15
    )
    mixed_domain_df = make_corpus(
        spark, [prose(1, 20, "ab") + " " + prose(1, 20, "yz")]
    )
    assert 0.1 < classifier.memberships(mixed_domain_df).first().posteriors[0] < 0.9


def test_assigns_rates_to_all_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    classifier = DomainClassifier.train(docs_df, "lang")
    rates = compute_mixing_rates(docs_df, classifier).collect()
    assert sum(row.repeats for row in rates) == docs_df.count()
    assert all(0 <= row.rate <= 1 and row.copies in (0, 1) for row in rates)
    assert all(
        row.posteriors == {"xx": 0.5, "yy": 0.5} for row in rates if not row.n_tokens
    )
    assert to_multiset(mix_documents(docs_df, classifier)) <= to_multiset(docs_df)


def test_keeps_all_documents_when_classifier_has_no_domains(spark):
    classifier = DomainClassifier.train(make_corpus(spark, []), "lang")
    docs_df = make_corpus(spark, ["a", None])
    assert compute_mixing_rates(make_corpus(spark, []), classifier).collect() == []
    assert to_multiset(
        compute_mixing_rates(docs_df, classifier), "domain", "copies"
    ) == to_multiset([(None, 1)] * 2)
