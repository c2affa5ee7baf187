"""Parsing and serialisation of key phrase and entity JSON payloads.

A payload is valid if it is a single JSON array whose objects all conform to the warehouse schema.
The parsers return a typed array for a valid payload and null otherwise, so one invalid element
invalidates the whole payload.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.functions.values import bind_value

DEFAULT_SOURCE_FIELD = "Description"

# Mappings from warehouse column name to JSON field name.
PHRASE_JSON_FIELDS = {"phrase": "phrase", "source_field": "source"}
ENTITY_JSON_FIELDS = {
    "entity_name": "entity",
    "entity_type": "type",
    "confidence": "confidence",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

ElementRule = Callable[[Column], Column]


def parse_strict_json(text: Column | str, value_type: str) -> Column:
    """Parse exactly one standard JSON value of the given type; return null for any other input.

    At the top level, ``from_json`` ignores trailing content and accepts a single object as an
    array. Wrapping the text in an object, followed by a sentinel field, prevents both.
    """
    wrapped_json = F.concat(F.lit('{"value":'), text, F.lit(',"end of value":null}'))
    return bind_value(
        F.from_json(wrapped_json, f"map<string,{value_type}>", _STRICT_JSON_OPTIONS),
        lambda parsed: F.when(
            F.map_keys(parsed) == F.lit(["value", "end of value"]), parsed["value"]
        ),
    )


def get_json_string(variant: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(_get_variant_type(variant) == "STRING", variant.cast("string"))


def _get_variant_type(variant: Column) -> Column:
    """Return a variant's type, or ``VOID`` for a JSON null or a missing field."""
    return F.coalesce(F.schema_of_variant(variant), F.lit("VOID"))


def _parse_objects(
    payload: Column | str,
    json_fields: dict[str, str],
    has_valid_types: ElementRule,
    is_within_limits: ElementRule,
    convert: ElementRule,
) -> Column:
    """Convert every object in a payload, or return null if any fails either check.

    Parsing fields as strings loses their JSON types, so ``has_valid_types`` runs on a second parse
    that reads them as variants. This is twice as fast as casting every value from its variant.
    """

    def array_schema(field_type: str) -> str:
        fields_ddl = ",".join(
            f"`{field}`:{field_type}" for field in json_fields.values()
        )
        return f"array<struct<{fields_ddl}>>"

    converted = bind_value(
        parse_strict_json(payload, array_schema("string")),
        lambda objects: F.when(
            F.forall(objects, is_within_limits), F.transform(objects, convert)
        ),
    )
    return F.when(
        F.forall(F.from_json(payload, array_schema("variant")), has_valid_types),
        converted,
    )


def parse_key_phrases(payload: Column | str) -> Column:
    """Parse a payload into an array of ``(phrase, source_field)``; null if invalid."""

    def get_source_field(element: Column) -> Column:
        return F.coalesce(element["source"], F.lit(DEFAULT_SOURCE_FIELD)).alias(
            "source_field"
        )

    def has_valid_types(element: Column) -> Column:
        has_phrase = _get_variant_type(element["phrase"]) == "STRING"
        return has_phrase & _get_variant_type(element["source"]).isin("STRING", "VOID")

    def is_within_limits(element: Column) -> Column:
        max_length = F.greatest(
            F.length(element["phrase"]), F.length(element["source"])
        )
        return max_length <= schemas.MAX_NAME_LENGTH

    def convert(element: Column) -> Column:
        return F.struct(element["phrase"].alias("phrase"), get_source_field(element))

    return _parse_objects(
        payload, PHRASE_JSON_FIELDS, has_valid_types, is_within_limits, convert
    )


def parse_entities(payload: Column | str) -> Column:
    """Parse a payload into an array of ``(entity_name, entity_type, confidence)``; null if invalid."""

    def parse_confidence(element: Column) -> Column:
        return element["confidence"].try_cast(schemas.SCORE)

    def has_valid_types(element: Column) -> Column:
        has_name_and_type = (_get_variant_type(element["entity"]) == "STRING") & (
            _get_variant_type(element["type"]) == "STRING"
        )
        return has_name_and_type & (
            _get_variant_type(element["confidence"]) != "STRING"
        )

    def is_within_limits(element: Column) -> Column:
        return (
            (F.length(element["entity"]) <= schemas.MAX_NAME_LENGTH)
            & (F.length(element["type"]) <= schemas.MAX_ENTITY_TYPE_LENGTH)
            & (element["confidence"].isNull() | parse_confidence(element).isNotNull())
        )

    def convert(element: Column) -> Column:
        return F.struct(
            element["entity"].alias("entity_name"),
            element["type"].alias("entity_type"),
            parse_confidence(element).alias("confidence"),
        )

    return _parse_objects(
        payload, ENTITY_JSON_FIELDS, has_valid_types, is_within_limits, convert
    )


def filter_valid_key_phrases(
    source_field: str, phrases_column: str = "key_phrases"
) -> Column:
    """Keep an analyser's phrases within the length limit, in the `parse_key_phrases` schema."""
    return F.transform(
        F.filter(
            phrases_column, lambda phrase: F.length(phrase) <= schemas.MAX_NAME_LENGTH
        ),
        lambda phrase: F.struct(
            phrase.alias("phrase"), F.lit(source_field).alias("source_field")
        ),
    )


def filter_valid_entities(entities_column: str = "entities") -> Column:
    """Keep an analyser's entities within the length limits, in the `parse_entities` schema."""

    def is_within_limits(entity: Column) -> Column:
        name_length = F.length(entity["entity_name"])
        type_length = F.length(entity["entity_type"])
        return (name_length <= schemas.MAX_NAME_LENGTH) & (
            type_length <= schemas.MAX_ENTITY_TYPE_LENGTH
        )

    return F.filter(entities_column, is_within_limits).try_cast(schemas.ENTITIES)


def to_payload(elements: Column | str, json_fields: dict[str, str]) -> Column:
    """Serialise an array of structs with warehouse column names to JSON, keeping null fields."""
    objects = F.transform(
        elements,
        lambda element: F.struct(
            *(element[column].alias(field) for column, field in json_fields.items())
        ),
    )
    return F.to_json(objects, {"ignoreNullFields": "false"})
