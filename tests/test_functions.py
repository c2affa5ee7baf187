"""Tests for the parsing functions, both as column expressions and as registered SQL functions."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hirelake.functions.calendar import date_attributes
from hirelake.functions.names import composite_key
from hirelake.functions.payloads import parse_entities, parse_key_phrases
from hirelake.functions.postings import (
    normalize_benefits,
    salary_max,
    salary_min,
    parse_skill_list,
)
from hirelake.functions.queries import unpack_entities
from hirelake.functions.sentiment import score_to_label
from hirelake.functions.text import LETTERS, words
from hirelake.functions.values import decimal_mean
from hirelake.operators.annotations import build_json_payloads
from hirelake.reports.catalog import publish
from hirelake.warehouse import Warehouse
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    to_multiset,
    make_df,
    make_reply,
    make_warehouse,
    write_data_folder,
)

SALARY_CASES = {
    "$59K-$99K": (59000, 99000),
    "$59.5k - $99k": (59500, 99000),
    "59000-99000": (59_000_000, 99_000_000),
    "59.555-1E2": (59560, None),
    "+.5--7.": (500, -7000),
    "10-20-30": (10000, None),
    "$59K-": (59000, None),
    "-70": (None, 70000),
    "5\t-6\n": (None, None),
    "$59,000-$99,000": (None, None),
    "9999999999999.99-9999999999999.995": (9_999_999_999_999_990, None),
    "$48K–$66K": (None, None),
    "٣-٤": (None, None),
    "negotiable": (None, None),
    None: (None, None),
}
SENTIMENT_CASES = {
    0.3999: "Negative",
    0.39996: "Neutral",
    0.6: "Neutral",
    0.60004: "Neutral",
    0.60005: "Positive",
    None: None,
}
BENEFIT_CASES = {
    "{'Gym', 'Worker's \"Fund\"'}": 'Gym, Workers "Fund"',
    "{}": "",
    None: None,
}
SKILL_CASES = {
    " SQL, ,Python,SQL,": ["SQL", "Python", "SQL"],
    "Cloud (a, b),\tGo": ["Cloud (a", "b)", "\tGo"],
    ",": [],
    "  ": None,
    None: None,
}

# Intentionally malformed test payloads.
MALFORMED_FOR_BOTH_PARSERS = [
    "",
    "null",
    "[null]",
    "[[]]",
    '["a"]',
    '{"phrase": "a", "entity": "a", "type": "b"}',
    '[{"phrase": "a", "entity": "a", "type": "b"}',
    '[{"phrase": "a", "entity": "a", "type": "b"}] and more',
    '[{"phrase": "a", "entity": "a", "type": "b"}]}',
    '[{"phrase": "a", "entity": "a", "type": "b"},]',
    '[{"phrase": "a", "entity": "a", "type": "b"}, {}]',
    '[{"phrase": "a", "entity": "a", "type": "b"}, 5]',
    "[{'phrase': 'a', 'entity': 'a', 'type': 'b'}]",
    '[{"Phrase": "a", "Entity": "a", "type": "b"}]',
    '[{"phrase": 5, "entity": 5, "type": "b"}]',
    '[{"phrase": null, "entity": null, "type": "b"}]',
    '[{"phrase": "a", "source": [], "entity": "a", "type": true}]',
    json.dumps([{"phrase": "p" * 256, "entity": "a", "type": "t" * 101}]),
]


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on ``given`` and maps inputs to results."""
    publish(Warehouse.of(spark))

    def evaluate_expression(expression, inputs, data_type="string"):
        input_df = make_df(spark, f"given {data_type}", [(value,) for value in inputs])
        return dict(input_df.select("given", expression).collect())

    return evaluate_expression


def test_parses_salary_bounds(evaluate):
    assert (
        evaluate(F.struct(salary_min("given"), salary_max("given")), SALARY_CASES)
        == SALARY_CASES
    )
    sql_expr = F.expr("struct(parse_salary_min(given), parse_salary_max(given))")
    assert evaluate(sql_expr, SALARY_CASES) == SALARY_CASES


def test_sentiment_score_is_rounded_before_classification(evaluate):
    assert (
        evaluate(score_to_label(F.col("given")), SENTIMENT_CASES, "double")
        == SENTIMENT_CASES
    )
    assert (
        evaluate(F.expr("classify_sentiment(given)"), SENTIMENT_CASES, "double")
        == SENTIMENT_CASES
    )


def test_normalizes_benefits(evaluate):
    assert evaluate(normalize_benefits("given"), BENEFIT_CASES) == BENEFIT_CASES
    assert evaluate(F.expr("clean_benefits(given)"), BENEFIT_CASES) == BENEFIT_CASES


def test_parses_skill_lists(spark, evaluate):
    assert evaluate(parse_skill_list("given"), SKILL_CASES) == SKILL_CASES
    input_df = make_df(spark, "given string", [(text,) for text in SKILL_CASES])
    exploded_df = spark.sql(
        "SELECT * FROM {lists}, LATERAL split_skills(given)", lists=input_df
    )
    assert to_multiset(exploded_df) == to_multiset(
        (text, skill) for text in SKILL_CASES for skill in SKILL_CASES[text] or ()
    )


def test_date_attributes_use_full_month_and_day_names(evaluate):
    attributes = F.struct(*date_attributes("given").values())
    leap_day = date(2024, 2, 29)
    assert evaluate(attributes, [leap_day], "date") == {
        leap_day: ("February", 2024, "Thursday")
    }


def test_tokenizes_text_into_lowercase_words(evaluate):
    text = "Ça VA?\nR2-D2 x²  東京🙂İz"
    assert evaluate(words("given"), [text, "?", None]) == {
        text: ["ça", "va", "r2", "d2", "x", "東京", "İz".lower()],
        "?": [],
        None: None,
    }
    assert evaluate(words("given", LETTERS), ["R2-D2"]) == {"R2-D2": ["r", "d"]}


def test_embedded_separators_do_not_cause_composite_key_collisions(spark):
    locations = [("a, b", "c"), ("a", "b, c"), ("1:a", ""), ("", "1:a"), ("A, B ", "C")]
    keys_df = make_df(spark, "city string, land string", locations).select(
        composite_key("city", "land")
    )
    assert sorted(to_multiset(keys_df).values()) == [1, 1, 1, 2]


def test_decimal_mean_rounds_half_up_once(spark):
    scores = [
        ("thirds", 1),
        ("thirds", 1),
        ("thirds", 2),
        ("thirds", None),
        ("none", None),
    ]
    scores += [("tie", Decimal("0.0001"))] + [("tie", 0)] * 199
    grouped = make_df(spark, "name string, score decimal(5,4)", scores).groupBy("name")
    expected = {"thirds": Decimal("1.333333"), "none": None, "tie": Decimal("0.000001")}
    assert dict(grouped.agg(decimal_mean("score")).collect()) == expected


def test_parses_valid_key_phrase_payloads(evaluate):
    expected = {
        " [ ] ": [],
        '[{"phrase": "5", "x": {"phrase": 1}}]': [("5", "Description")],
        '[{"phrase": " \\u00e9\\"", "source": null}]': [(' é"', "Description")],
        json.dumps([{"source": "", "phrase": "🙂" * 255}] * 2): [("🙂" * 255, "")] * 2,
    }
    assert evaluate(parse_key_phrases("given"), expected) == expected


def test_entity_confidence_must_be_in_range_number_or_null(evaluate):
    valid_cases = {
        "0.12345": Decimal("0.1235"),
        "-5e-5": Decimal("-0.0001"),
        "1": 1,
        "null": None,
    }
    invalid_cases = ['"0.5"', "9.99995", "true", "NaN", "[0.5]", "1e400"]
    make_payload = '[{{"entity": "a", "type": "b", "confidence": {}}}]'.format
    expected = {
        make_payload(text): [("a", "b", value)] for text, value in valid_cases.items()
    }
    expected |= {make_payload(text): None for text in invalid_cases}
    assert evaluate(parse_entities("given"), expected) == expected


@pytest.mark.parametrize("parse", [parse_key_phrases, parse_entities])
def test_malformed_payloads_parse_to_null(evaluate, parse):
    assert evaluate(parse("given"), MALFORMED_FOR_BOTH_PARSERS) == dict.fromkeys(
        MALFORMED_FOR_BOTH_PARSERS
    )


def test_malformed_payloads_are_quarantined_without_duplicates(spark, tmp_path):
    replies = [
        make_reply(1, entities_json="[{"),
        make_reply(1, entities_json="[{"),
        make_reply(2),
    ]
    folder = write_data_folder(tmp_path / "data", text_analyses=replies)
    assert unpack_entities(spark, folder, quarantine=str(tmp_path / "aside")).isEmpty()
    assert to_multiset(spark.read.parquet(str(tmp_path / "aside"))) == to_multiset(
        [(1, 1, "[{")]
    )


def test_json_payloads_contain_stored_rows_in_id_order(spark):
    tables = generate_edge_case_tables(seed=8)
    stored_tables = {
        name: tables[name] for name in ("fact_job", "job_key_phrase", "job_entity")
    }
    payload_rows = build_json_payloads(make_warehouse(spark, **stored_tables)).collect()

    assert to_multiset((row.job_id,) for row in payload_rows) == to_multiset(
        (j["job_id"],) for j in stored_tables["fact_job"]
    )
    for job in payload_rows:
        expected_phrases = [
            {"phrase": row["phrase"], "source": row["source_field"]}
            for row in sorted(
                stored_tables["job_key_phrase"], key=lambda row: row["phrase_id"]
            )
            if row["job_id"] == job.job_id
        ]
        expected_entities = [
            {"entity": row.get("entity_name"), "type": row.get("entity_type")}
            | {"confidence": row["confidence"]}
            for row in stored_tables["job_entity"]
            if row["job_id"] == job.job_id
        ]
        assert json.loads(job.key_phrases_json) == expected_phrases
        assert json.loads(job.entities_json, parse_float=Decimal) == expected_entities
        assert (job.phrase_count, job.entity_count) == (
            len(expected_phrases),
            len(expected_entities),
        )
