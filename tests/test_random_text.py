"""Fuzz tests that compare text expressions with Python reference implementations."""

import json
import re
import unicodedata
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby
from random import Random

from hirelake.enrichment.entities import count_mentions
from hirelake.enrichment.phrases import key_phrases
from hirelake.functions.payloads import parse_entities
from hirelake.market.pay import sector
from hirelake.sources.files import read_landing_files, write_landing_files
from tests.support import to_multiset, make_df, posting, make_postings_df

JSON_FRAGMENTS = [
    *'{}[]",:\\ \t\n-+.e059',
    "null",
    "true",
    '"type"',
    '"x":',
    "\\u0041",
    "/*",
    "é",
]


def generate_random_strings(
    fragments: list[str], count: int = 3000, longest: int = 14
) -> list[str]:
    rng = Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]


def mutate_json(text: str, count: int = 6000) -> list[str]:
    """Return copies of a JSON string, each with one random substring replaced."""
    rng = Random(2)
    offsets = (rng.randint(0, len(text)) for _ in range(count))
    return [
        text[:offset] + replacement + text[offset + rng.choice([0, 0, 1, 1, 3, 99]) :]
        for offset, replacement in zip(
            offsets, generate_random_strings(JSON_FRAGMENTS, count, longest=2)
        )
    ]


def assert_matches_reference(spark, expression, reference, texts) -> None:
    rows = (
        make_df(spark, "text string", zip(set(texts)))
        .select("text", expression("text"))
        .collect()
    )
    assert [
        (text, actual, reference(text))
        for text, actual in rows
        if actual != reference(text)
    ][:3] == []


def is_word_character(character: str) -> bool:
    return character.isalpha() or unicodedata.category(character) == "Nd"


def parse_strict_json(text: str):
    try:
        return json.loads(text, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None


def test_parse_entities_matches_reference(spark):
    def parse_entity(entity) -> tuple:
        name, entity_type, confidence = (
            entity.get(key) for key in ("entity", "type", "confidence")
        )
        if confidence is not None:
            assert isinstance(confidence, Decimal) and abs(confidence) < Decimal(
                "9.99995"
            )
            confidence = confidence.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        assert isinstance(name, str) and isinstance(entity_type, str)
        return name, entity_type, confidence

    def reference(text: str):
        parsed = parse_strict_json(text)
        try:
            return (
                [parse_entity(entity) for entity in parsed]
                if isinstance(parsed, list)
                else None
            )
        except (AssertionError, AttributeError):
            return None

    valid_json = (
        '[{"entity":"a","type":"b","confidence":0.25},{"x":[1],"type":"","entity":"7"}]'
    )
    assert_matches_reference(spark, parse_entities, reference, mutate_json(valid_json))


def test_sector_matches_reference(spark):
    def reference(text: str) -> str:
        profile = parse_strict_json(text)
        raw_sector = profile.get("Sector") if isinstance(profile, dict) else None
        return (
            isinstance(raw_sector, str) and raw_sector.strip(" ").lower()
        ) or "unknown"

    assert_matches_reference(
        spark,
        sector,
        reference,
        mutate_json('{"a":{"Sector":"x"},"Sector":" Care","n":1}'),
    )


def test_key_phrases_match_reference(spark):
    def reference(text: str) -> list[str]:
        word_mask = "".join("w" if is_word_character(char) else char for char in text)
        tokens = [
            text[match.start() : match.end()].lower() if match[0][0] == "w" else "of"
            for match in re.finditer("w+(?:-w+)*|[^ ]", word_mask)
        ]
        phrases = [
            " ".join(group)
            for is_stopword, group in groupby(tokens, "of".__eq__)
            if not is_stopword
        ]
        return sorted(dict.fromkeys(phrases), key=lambda phrase: -phrase.count(" "))[:3]

    fragments = [*"aB7é²𝒜🙂İ|_.\t\u0301--    ", "of", "OF", " of "]
    assert_matches_reference(
        spark,
        lambda text: key_phrases(text, ["of"], 3),
        reference,
        generate_random_strings(fragments),
    )


def test_entity_mentions_match_reference(spark):
    patterns = {
        "Email": r"[a-z0-9._+-]+@[a-z0-9-]+(?:\.[a-z0-9-]+)+",
        "URL": r"https?://[a-z0-9./_-]*[a-z0-9]",
        "Quantity": r"[0-9]+ years",
    }
    skill_names = ["a", "a a", "é 7 a", "7 years", "a b a b a"]
    fragments = [
        *"aAbÉ7@@.._-/  🙂",
        "a.b",
        "a@b.a",
        "http://",
        "HTTPS://",
        " years",
        " Years",
    ]
    texts = set(generate_random_strings(fragments))
    expected = Counter()
    for text in texts:
        tokens = [
            "".join(chars)
            for is_word, chars in groupby(text.lower(), is_word_character)
            if is_word
        ]
        ngrams = (
            tokens[start:stop]
            for stop in range(len(tokens) + 1)
            for start in range(stop)
        )
        expected.update(
            (text, "Skill", name)
            for name in map(" ".join, ngrams)
            if name in skill_names
        )
        for entity_type, pattern in patterns.items():
            expected.update(
                (text, entity_type, name) for name in re.findall(pattern, text.lower())
            )

    texts_df = make_df(spark, "id string, text string", zip(texts, texts))
    entities_df = make_df(
        spark,
        "entity_type string, entity_name string",
        [("Skill", n) for n in skill_names],
    )
    actual = to_multiset(
        count_mentions(texts_df, "text", entities_df).drop("confidence")
    )
    assert actual == to_multiset(
        (*mention, count) for mention, count in expected.items()
    )


def test_landing_files_round_trip(spark, tmp_path):
    texts = generate_random_strings(
        [*'""\',,\\\r\n\t #a\0\x1a\ufeff\u2028🙂', "null", "NaN"], longest=5
    )
    rows = [
        posting(i, job_title=text, skills_string=text[::-1])
        for i, text in enumerate(texts)
    ]
    postings_df = make_postings_df(spark, rows)
    for file_format in ("csv", "json"):
        write_landing_files(postings_df, str(tmp_path / file_format), file_format)
        actual = to_multiset(
            read_landing_files(spark, str(tmp_path / file_format), file_format),
            *postings_df.columns
        )
        assert [row[3] for row in to_multiset(postings_df) - actual][:9] == []
        assert actual.total() == len(rows)
