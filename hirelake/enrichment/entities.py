"""Regex- and gazetteer-based entity recognition, a local substitute for a hosted NER service."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.functions.text import find_all_matches, words
from hirelake.functions.values import collection_literal, evaluate_once
from hirelake.runtime import materialize, union_all
from hirelake.warehouse import Warehouse


def _build_mention(name: Column, entity_type: Column, confidence: float) -> Column:
    return F.struct(
        name.alias("entity_name"),
        entity_type.alias("entity_type"),
        F.lit(confidence).alias("confidence"),
    )


@dataclass(frozen=True)
class EntityRule:
    """A regex whose first group captures an entity. It runs only on text containing ``needs``."""

    entity_type: str
    pattern: str
    confidence: float
    needs: str

    def mentions(self, text: Column) -> Column:
        """Return the matches as an array of ``(entity_name, entity_type, confidence)`` structs."""
        names = F.when(
            text.contains(self.needs), find_all_matches(text, self.pattern, 1)
        )
        return F.transform(
            F.coalesce(names, F.array()),
            lambda name: _build_mention(name, F.lit(self.entity_type), self.confidence),
        )


# The lookbehinds do not affect results. They avoid rescanning a long non-match at every offset.
PATTERN_RULES = (
    EntityRule(
        "Email",
        r"(?i)(?:\G|(?<![a-z0-9._+-]))([a-z0-9._+-]++@[a-z0-9-]++(?:\.[a-z0-9-]++)++)",
        0.99,
        needs="@",
    ),
    EntityRule("URL", r"(?i)(https?://[a-z0-9./_-]*[a-z0-9])", 0.99, needs="://"),
    EntityRule("Quantity", r"([0-9](?<![0-9]{2})[0-9]*+ years)", 0.9, needs=" years"),
)

_CAPITALIZED = r"\p{Lu}[\p{L}\p{Nd}&+#-]*+"
_PROPER_NAME = rf"{_CAPITALIZED}(?:(?: | & ){_CAPITALIZED})*+(?:, (?:Ltd|Inc)\.)?"

POSTING_RULES = (
    EntityRule("PhoneNumber", r"(\+[0-9]{1,3}(?:[ -][0-9]{2,}+){2,}+)", 0.9, needs="+"),
    EntityRule(
        "Organization",
        rf"(?:\A|[.!?\n] ?)({_PROPER_NAME}) is hiring",
        0.8,
        needs=" is hiring",
    ),
)

# Keywords that determine the entity type of the capitalized name, or list of names, after them.
CONTEXT_KEYWORDS = {
    "Location": ("in", "near"),
    "Organization": ("at", "join", "come to", "welcome to", "work for"),
    "Person": (
        "ask for",
        "call",
        "contact",
        "report to",
        "reporting to",
        "speak to",
        "talk to",
    ),
    "Skill": (
        *("degree in", "experience in", "fluent in", "proficient in", "skilled in"),
        *("knowledge of", "using", "with"),
    ),
}
# Names that are always capitalized in English. Their type overrides the context keyword's type.
COMMON_NAMES = {
    "DateTime": """January February March April May June July August September October November
        December Monday Tuesday Wednesday Thursday Friday Saturday Sunday""".split(),
    "Skill": """Arabic Chinese Dutch English French German Hindi Italian Japanese Korean Mandarin
        Polish Portuguese Russian Spanish Turkish""".split(),
}

CONTEXT_MATCH_CONFIDENCE = 0.7
KNOWN_NAME_CONFIDENCE = 0.8
FIRST_WORD_BUCKETS = 1 << 17


def _extract_rule_mentions(text: Column, rules: tuple[EntityRule, ...]) -> Column:
    return F.concat(*(rule.mentions(text) for rule in rules))


def _lookup_entity_type(term: Column, terms_by_type: dict) -> Column:
    type_by_term = {
        entry: entity_type
        for entity_type, entries in terms_by_type.items()
        for entry in entries
    }
    return collection_literal(type_by_term, "map<string,string>")[term]


def _extract_context_mentions(text: Column) -> Column:
    def parse_mentions(matched_text: Column) -> Column:
        keyword = F.regexp_extract(matched_text, r"^(.+?) \p{Lu}", 1)
        names = find_all_matches(
            F.substr(matched_text, F.length(keyword) + 2), _PROPER_NAME
        )
        context_type = _lookup_entity_type(F.lower(keyword), CONTEXT_KEYWORDS)
        return F.transform(
            names,
            lambda name: _build_mention(
                name,
                F.coalesce(_lookup_entity_type(name, COMMON_NAMES), context_type),
                CONTEXT_MATCH_CONFIDENCE,
            ),
        )

    keyword_pattern = "|".join(
        keyword for keywords in CONTEXT_KEYWORDS.values() for keyword in keywords
    )
    # The lookahead avoids testing every keyword after every space.
    pattern = (
        rf"\s(?=\S++ (?:\S++ )?\p{{Lu}})((?i:{keyword_pattern}) {_PROPER_NAME}"
        rf"(?:(?:,|,? and|,? or) {_PROPER_NAME})*+)"
    )
    return F.flatten(
        F.transform(
            find_all_matches(F.concat_ws("", F.lit(" "), text), pattern, 1),
            parse_mentions,
        )
    )


def with_entities(frame: DataFrame, text_column: str) -> DataFrame:
    """Add an ``entities`` column using regex rules and context keywords, without reference data."""
    text = F.col(text_column)
    mentions = F.concat(
        _extract_rule_mentions(text, PATTERN_RULES + POSTING_RULES),
        _extract_context_mentions(text),
    )
    valid_mentions = F.filter(
        mentions,
        lambda mention: F.length(mention["entity_name"]) <= schemas.MAX_NAME_LENGTH,
    )
    return frame.withColumn("entities", valid_mentions)


def get_known_entities(warehouse: Warehouse) -> DataFrame:
    """Return the warehouse's companies, cities and skills as ``entity_type``, ``entity_name``."""
    sources_by_type = {
        "Organization": (warehouse.dim_company, "company_name"),
        "Location": (warehouse.dim_location, "city"),
        "Skill": (warehouse.dim_skill, "skill_name"),
    }
    return union_all(
        table.select(
            F.lit(entity_type).alias("entity_type"), F.col(column).alias("entity_name")
        )
        for entity_type, (table, column) in sources_by_type.items()
    )


def with_known_entities(
    frame: DataFrame, text_column: str, names: DataFrame
) -> DataFrame:
    """Add an ``entities`` column from `count_mentions`, dropping names over the length limit."""
    mention_counts = count_mentions(
        frame.select("ingest_seq", text_column), text_column, names
    )
    mention = F.struct("entity_name", "entity_type", "confidence")
    mention_arrays = F.collect_list(
        F.array_repeat(mention, F.col("mentions").cast("int"))
    )
    entities_df = (
        mention_counts.where(F.length("entity_name") <= schemas.MAX_NAME_LENGTH)
        .groupBy("ingest_seq")
        .agg(F.sort_array(F.flatten(mention_arrays)).alias("entities"))
    )
    joined_df = frame.join(entities_df, "ingest_seq", "left")
    return joined_df.withColumn("entities", F.coalesce("entities", F.array()))


def count_mentions(texts: DataFrame, text_column: str, names: DataFrame) -> DataFrame:
    """Count each row's mentions of known names, emails, URLs and durations, in lowercase.

    The other columns of ``texts`` form the row key and are retained. Overlapping mentions are all
    counted.
    """
    key_columns = [column for column in texts.columns if column != text_column]
    lowercase_df = texts.withColumn(text_column, F.lower(text_column))
    rule_matches = lowercase_df.select(
        *key_columns,
        F.inline(_extract_rule_mentions(F.col(text_column), PATTERN_RULES)),
    )
    # Repartition to avoid skew: the join's partitioning puts all mentions of a name in one task.
    name_matches = _match_known_names(
        texts, text_column, key_columns, names
    ).repartition(*key_columns)
    entity_columns = ["entity_type", "entity_name", "confidence"]
    return union_all(
        matches.groupBy(*key_columns, *entity_columns).agg(
            F.count("*").alias("mentions")
        )
        for matches in (name_matches, rule_matches)
    )


def _match_known_names(
    texts: DataFrame, text_column: str, key_columns: list[str], names: DataFrame
) -> DataFrame:
    """Join word n-grams from the texts to a gazetteer with any number of names of any length.

    Generating every n-gram length at every position would blow up the row count. Instead, first
    words are hashed into a fixed number of buckets, and a lookup table of name lengths per bucket
    determines which n-grams to generate. That table stays small enough to broadcast regardless of
    the number of names.
    """

    def hash_to_bucket(word: Column) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(FIRST_WORD_BUCKETS))

    tokenized_names = names.select("entity_type", words("entity_name").alias("words"))
    gazetteer = materialize(
        tokenized_names.where("size(words) > 0")
        .select(
            "entity_type",
            F.array_join("words", " ").alias("entity_name"),
            hash_to_bucket(F.col("words")[0]).alias("bucket"),
            F.size("words").alias("length"),
        )
        .distinct()
    )
    lengths_by_bucket = gazetteer.groupBy("bucket").agg(
        F.collect_set("length").alias("lengths")
    )
    ngrams = (
        texts.select(*key_columns, evaluate_once(words(text_column)).alias("words"))
        .select(*key_columns, "words", F.posexplode("words"))
        .withColumn("bucket", hash_to_bucket(F.col("col")))
        .join(F.broadcast(lengths_by_bucket), "bucket")
        .withColumn("length", F.explode("lengths"))
        .where("pos + length <= size(words)")
        .selectExpr(
            *key_columns,
            "array_join(slice(words, pos + 1, length), ' ') AS entity_name",
        )
    )
    matches = ngrams.join(gazetteer.select("entity_type", "entity_name"), "entity_name")
    return matches.withColumn("confidence", F.lit(KNOWN_NAME_CONFIDENCE))
