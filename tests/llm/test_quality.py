"""Tests for per-document quality metrics and per-host boilerplate removal."""

from hirelake.llm import queries
from hirelake.llm.corpus import read_corpus
from hirelake.llm.quality import QualityRules, assess_quality, clean_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_edge_case_documents,
    collect_by_doc_id,
    make_corpus,
    documents,
    prose,
)
from tests.support import to_multiset, physical_plan

TEMPLATE = prose(0, 70)


def make_site_corpus(spark):
    """Build a corpus with two hosts.

    Host "a" repeats a footer and a template. Host "b" has each only once, plus many
    duplicates of one document.
    """
    footers = [
        "Page 1 of our site",
        "PAGE 22  of our site ",
        *["page 3 of Our site"] * 3,
    ]
    texts = {i: f"{prose(i, 60)}\n{footer}" for i, footer in enumerate(footers, 1)}
    texts |= {
        i: f"{TEMPLATE}\n{prose(i, num_words)}"
        for i, num_words in enumerate([20, 50, 80, 110], 10)
    }
    rows = [(doc_id, text, None, "a") for doc_id, text in texts.items()]
    rows += [(20, f"{TEMPLATE}\nPage 1 of our site", None, "b")]
    return documents(
        spark, rows + [(i, prose(30, 60), None, "b") for i in range(30, 40)]
    )


def test_sample_metrics_match_sql(spark, data_dir):
    result_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(
        result_df, "quality_measures", documents=read_corpus(spark, data_dir)
    )
    counts = to_multiset(result_df, "base_failed", "kept")
    assert not counts[True, True] and counts[False, False] < 0.01 * counts[False, True]
    assert not any(
        keyword in physical_plan(result_df) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_edge_case_metrics_match_sql(spark):
    texts = [
        "a b c x a b c",
        "a b c d a b c d e",
        "x\nx\n \n \nx\r\nX\nx",
        "#*$%&|<> a b",
    ]
    docs_df = make_corpus(
        spark, [*texts, *EDGE_CASE_TEXTS, *(prose(n, 45 + n, "a") for n in range(10))]
    )
    assert_matches_sql(assess_quality(docs_df), "quality_measures", documents=docs_df)


def test_removes_boilerplate_and_rejects_documents_with_too_little_content(
    spark, as_if_large
):
    results = collect_by_doc_id(assess_quality(make_site_corpus(spark)))
    cleaned = collect_by_doc_id(clean_documents(make_site_corpus(spark)))
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {10, 11}
    assert [results[doc_id].n_removed_words for doc_id in (1, 10, 20, 30)] == [
        5,
        70,
        0,
        0,
    ]
    assert set(cleaned) == set(results) - {10, 11}
    assert [cleaned[doc_id].text for doc_id in (1, 12, 30)] == [
        prose(1, 60),
        prose(12, 80),
        prose(30, 60),
    ]


def test_line_removal_requires_both_thresholds(spark):
    results = collect_by_doc_id(
        assess_quality(make_site_corpus(spark), QualityRules(max_line_share=0.5))
    )
    assert [results[doc_id].n_removed_lines for doc_id in (1, 10)] == [1, 0]


def test_detects_template_on_host_with_one_third_of_rows(spark, as_if_large):
    hosts = ["large", "second", "third"]
    rows = [(i, f"{TEMPLATE}\n{prose(i, 20)}", None, "large") for i in range(1, 7)]
    rows += [(i, f"{prose(i, 60)}\nA saying", None, "large") for i in range(7, 12)]
    rows += [(i, prose(i, 60), None, hosts[i % 3]) for i in range(12, 2400)]
    results = collect_by_doc_id(assess_quality(documents(spark, rows)))
    removed_counts = {
        doc_id: row.n_removed_words
        for doc_id, row in results.items()
        if row.n_removed_words
    }
    assert removed_counts == dict.fromkeys(range(1, 7), 70)
    assert {doc_id for doc_id, row in results.items() if not row.kept} == set(
        removed_counts
    )


def test_assesses_all_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    passed = [(doc_id, True) for doc_id in (20, 21, 21, 21, 22, 22, None)]
    failed = [(doc_id, False) for doc_id in [*range(10), None]]
    assert to_multiset(assess_quality(docs_df), "doc_id", "kept") == to_multiset(
        passed + failed
    )
    cleaned_df = clean_documents(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes and to_multiset(
        cleaned_df, "doc_id", "true"
    ) == to_multiset(passed)


def test_empty_input_returns_no_assessments(spark):
    assert assess_quality(make_corpus(spark, [])).collect() == []
