"""Tests for the built-in analysers and failure isolation of user-supplied models."""

import json
import statistics
from contextlib import suppress

import pytest
from pyspark import TaskContext

from hirelake import schemas
from hirelake.enrichment import analysis, queries
from hirelake.enrichment.analysis import Analysers, analyse, build_model_analyser
from hirelake.enrichment.entities import count_mentions, with_entities
from hirelake.enrichment.lexicon import Lexicon, with_sentiment
from hirelake.enrichment.models import call_model, count_failures
from hirelake.enrichment.phrases import with_key_phrases
from hirelake.sources.store import TableStore
from hirelake.sources.tables import read_table
from tests.odd_rows import generate_edge_case_tables
from tests.support import to_multiset, make_df, posting, write_data_folder


@pytest.fixture
def texts(spark):
    schema = "ingest_seq bigint, job_id bigint, text string"
    return lambda *values: make_df(
        spark, schema, [(7 * i, i, text) for i, text in enumerate(values)]
    )


def collect_in_ingest_order(df, *columns) -> list:
    return df.orderBy("ingest_seq").select(*columns).collect()


def test_sentiment_supports_custom_lexicon_and_negation(texts):
    lexicon = Lexicon(positive=["Schön"], negative=["grim"], negators=["not"])
    df = texts("SCHÖN, schön; grim", "not grim", "grimly", " ", None)
    actual = collect_in_ingest_order(
        with_sentiment(df, "text", lexicon), "sentiment_label", "sentiment_score"
    )
    nulls = (None, None)
    assert actual == [
        ("Positive", 2 / 3.5),
        ("Positive", 1 / 1.5),
        ("Neutral", 1.0),
        nulls,
        nulls,
    ]


def test_phrases_are_ranked_by_length_then_position(texts):
    text = (
        "Rota; night  shifts OR Long-term care plans, night shifts, x--y\tz "
        + "w" * 256
    )
    phrases_df = with_key_phrases(
        texts(text, "", None), "text", stop_words=["or"], limit=4
    )
    expected = [["long-term care plans", "night shifts", "rota", "x"], [], None]
    assert [
        row.key_phrases for row in collect_in_ingest_order(phrases_df, "key_phrases")
    ] == expected


def test_counts_nested_and_overlapping_mentions_at_end_of_long_text(spark, texts):
    entities = [
        ("Skill", "go go"),
        ("Skill", "GO-GO"),
        ("Location", "Go"),
        ("Skill", "++"),
    ]
    entities_df = make_df(spark, "entity_type string, entity_name string", entities)
    mentions_df = count_mentions(
        texts("filler " * 20_000 + "Go, go\ngo for 12 years"), "text", entities_df
    )
    expected = [
        ("Skill", "go go", 2),
        ("Location", "go", 3),
        ("Quantity", "12 years", 1),
    ]
    assert to_multiset(
        mentions_df, "entity_type", "entity_name", "mentions"
    ) == to_multiset(expected)


def test_model_failure_is_isolated_to_one_document_or_call(
    texts, as_if_large, monkeypatch
):
    def model(documents):
        if "crash" in documents:
            raise TimeoutError
        if "short" in documents:
            return []
        bad_results = {"bad": ValueError("no"), "mistyped": {"size": "many"}}
        return [bad_results.get(text, {"size": len(text)}) for text in documents]

    monkeypatch.setattr("hirelake.operators.ordering.MIN_BLOCK_ROWS", 1)
    df = texts(
        "a", "bad", "crash", "b", None, "", "short", "c", "mistyped", "d", "last"
    )
    result_df = call_model(
        df, "text", model, schemas.make_schema(size=schemas.INT), call_size=2
    )
    assert collect_in_ingest_order(result_df, "call_number", "outcome", "size") == [
        (1, "ok", 1),
        (1, "document_error", None),
        *[(2, "call_failed", None)] * 2,
        *[(3, "skipped", None)] * 2,
        *[(4, "call_failed", None)] * 2,
        *[(5, "call_failed", None)] * 2,
        (6, "ok", 4),
    ]
    assert count_failures(result_df).first() == (11, 1, 3)


def test_model_analysers_fail_independently(texts):
    def sentiment_model(documents):
        scores = {"positive": 0.1, "neutral": 0.2, "negative": 0.7}
        return [
            {"confidence_scores": scores, "sentiment_label": "negative"}
            for _ in documents
        ]

    def key_phrase_model(documents):
        return [
            None if text == "hard" else {"key_phrases": [text]} for text in documents
        ]

    def entity_model(documents):
        return [{"entities": []} for _ in documents]

    analysers = Analysers(
        build_model_analyser(sentiment_model, analysis.SENTIMENT_RESULT_SCHEMA),
        build_model_analyser(key_phrase_model, analysis.KEY_PHRASE_RESULT_SCHEMA),
        build_model_analyser(entity_model, analysis.ENTITY_RESULT_SCHEMA),
    )
    analysed_df = analyse(texts("easy", "hard", " "), "text", analysers)
    assert collect_in_ingest_order(
        analysed_df, "sentiment_label", "key_phrases", "entities"
    ) == [
        ("Negative", ["easy"], []),
        ("Negative", None, []),
        (None, [], []),
    ]


def test_model_calls_on_small_input_are_distributed_across_tasks(texts):
    def model(documents):
        return [{"task": TaskContext.get().partitionId()}] * len(documents)

    df = texts(*["text"] * 1500).coalesce(1)
    schema = schemas.make_schema(task=schemas.INT)
    assert (
        len(to_multiset(call_model(df, "text", model, schema, parallelism=5), "task"))
        == 5
    )
    assert (
        len(
            to_multiset(
                build_model_analyser(model, schema, parallelism=5)(df, "text"), "task"
            )
        )
        == 5
    )


def test_entity_types_are_inferred_from_context(texts):
    text = "Start in March. Fluent in English, skilled in Python. Report to Alice and Bob in Yew."
    (row,) = with_entities(texts(text), "text").collect()
    assert {entity.entity_name: entity.entity_type for entity in row.entities} == {
        "March": "DateTime",
        "English": "Skill",
        "Python": "Skill",
        "Alice": "Person",
        "Bob": "Person",
        "Yew": "Location",
    }


def test_enriches_all_edge_case_postings_and_writes_results(spark, tmp_path):
    tables = generate_edge_case_tables(seed=12)
    target = str(tmp_path / "out")
    folder = write_data_folder(tmp_path / "data", **tables)
    enriched = queries.enrich_postings(spark, folder, target=target).collect()

    text_by_seq = {
        row["ingest_seq"]: row["job_description"] or ""
        for row in tables["raw_postings"]
    }
    assert sorted(row.ingest_seq for row in enriched) == sorted(text_by_seq)
    for row in enriched:
        text = text_by_seq[row.ingest_seq]
        assert (
            row.analysed == bool(text.strip(" ")) == (row.sentiment_label is not None)
        )
        extracted = row.key_phrases + [entity.entity_name for entity in row.entities]
        assert all(
            len(span) <= 255 and span.lower() in text.lower() for span in extracted
        )
    snapshot = TableStore(spark, target).latest()
    assert snapshot.read("key_phrases").count() == sum(
        len(row.key_phrases) for row in enriched
    )
    assert snapshot.read("entities").count() == sum(
        len(row.entities) for row in enriched
    )
    section_counts = to_multiset(snapshot.read("preview"), "section")
    assert section_counts == {("sentiment",): 5, ("phrase",): 10, ("entity",): 10}


@pytest.mark.parametrize("first_with_place", [0, 150])
def test_preview_shows_earliest_results(spark, tmp_path, first_with_place):
    postings = [
        posting(i, job_description="Calm" + " in Yew" * (i >= first_with_place))
        for i in range(200)
    ]
    preview_df = queries.preview_enrichment(
        spark, write_data_folder(tmp_path, raw_postings=postings)
    )
    expected = [("sentiment", i, "Positive") for i in range(5)]
    expected += [("entity", first_with_place + i, "Yew") for i in range(10)]
    assert to_multiset(
        preview_df.where("section != 'phrase'"), "section", "job_id", "found"
    ) == to_multiset(expected)


def test_built_in_analysers_mostly_agree_with_service(spark, data_dir):
    enriched = {
        row.ingest_seq: row
        for row in queries.enrich_postings(spark, data_dir).collect()
    }
    replies = read_table(spark, data_dir, "text_analyses").distinct().collect()
    label_pairs = [
        (enriched[row.ingest_seq].sentiment_label, row.sentiment) for row in replies
    ]
    assert (
        statistics.mean(
            prediction == label.title() for prediction, label in label_pairs if label
        )
        >= 0.65
    )

    def compute_metrics(column: str, fields: tuple[str, ...]) -> tuple[float, float]:
        expected, predicted = set(), set()
        for row in replies:
            with suppress(AttributeError, KeyError, TypeError, ValueError):
                payload = json.loads(row[f"{column}_json"])
                expected |= {
                    (row[0], *(item[field].lower() for field in fields))
                    for item in payload
                }
                extracted = [
                    item[:2] if column == "entities" else [item]
                    for item in enriched[row[0]][column]
                ]
                predicted |= {(row[0], *map(str.lower, item)) for item in extracted}
        return len(expected & predicted) / len(expected), len(predicted) / len(expected)

    recall, count_ratio = compute_metrics("key_phrases", ("phrase",))
    assert recall >= 0.5 and count_ratio <= 3
    recall, count_ratio = compute_metrics("entities", ("entity", "type"))
    assert recall >= 0.85 and count_ratio <= 1.3
