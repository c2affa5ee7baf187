"""Answer natural-language questions about skills, salaries, employers and locations.

Keywords select a subject and a measure. Roles, locations, employers, portals and skills named in a
question are looked up in the dimension tables and become job filters, as do years and work types.
Every token must be recognised in one of these ways or be a stop word. Otherwise the question is
rejected, because ignoring a token could change its meaning.
"""

import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.functions.names import name_key
from hirelake.functions.text import words
from hirelake.functions.values import decimal_mean
from hirelake.operators.dimensions import COMPANY, LOCATION, PORTAL, ROLE, SKILL
from hirelake.operators.ordering import top_n
from hirelake.reports import rankings, searches
from hirelake.runtime import union_all
from hirelake.warehouse import Warehouse

JOBS_PATTERN = "jobs?|postings?|openings?|vacanc(?:y|ies)|positions?"
SUBJECT_PATTERNS = {
    "skill": "skills?|technologies|tools|competencies",
    "company": "compan(?:y|ies)|employers?|firms?|who",
    "country": "countr(?:y|ies)",
    "city": "cit(?:y|ies)|locations?|places?|where",
    "portal": "(?:job )?(?:portals?|boards?)",
    "role": "(?:job )?(?:roles?|occupations?)",
    "job": f"(?:{JOBS_PATTERN})(?! portal| board| role)",
}
MEASURE_PATTERNS = {
    "avg_salary_max": "salar(?:y|ies)|pay|pays|paying|paid|wages?|earns?|earnings",
    "positive_count": "positive",
    "neutral_count": "neutral",
    "negative_count": "negative",
    "avg_sentiment_score": "sentiment|tone",
    "job_count": rf"demand(?:ed)?|popular|common|(?:most|fewest|\d+) (?:{JOBS_PATTERN})(?= pay| with|$)",
}
COMPARISON_OPERATORS = {
    "at least": operator.ge,
    "at most": operator.le,
    **dict.fromkeys(["more than", "over", "above"], operator.gt),
    **dict.fromkeys(["less than", "fewer than", "under", "below"], operator.lt),
}
NEGATION_PATTERN = "outside|except|excluding|without|other than|not"
COUNT_PATTERN = "how many|number of|counts?"
ASCENDING_PATTERN = "lowest|least|fewest|worst"
WORK_TYPES = ("remote", "hybrid", "onsite")
STOP_WORDS_PATTERN = "|".join(
    """a all an and are as ask asked at average best by do does each every find for from get give
    has have highest hire hires hiring how in is list me mean most much name need needed needs of
    offer offers on or per post posted posts require required requires s show that the there to top
    want wanted wants was were what which with""".split()
)
KNOWN_WORDS_PATTERN = "|".join(
    [
        *SUBJECT_PATTERNS.values(),
        *MEASURE_PATTERNS.values(),
        COUNT_PATTERN,
        ASCENDING_PATTERN,
        STOP_WORDS_PATTERN,
    ]
)

DIMENSION_BY_COLUMN = {
    "role_name": ROLE,
    "city": LOCATION,
    "country": LOCATION,
    "company_name": COMPANY,
    "portal_name": PORTAL,
    "skill_name": SKILL,
}
DIMENSION_BY_SUBJECT = dict(
    skill=SKILL, company=COMPANY, city=LOCATION, portal=PORTAL, role=ROLE
)


@dataclass(frozen=True)
class Filter:
    """A job predicate: ``column`` matches one of ``wordings``, or none of them if ``negated``."""

    column: str
    wordings: tuple[str, ...]
    negated: bool

    def __str__(self) -> str:
        return f"{self.column} {'!=' if self.negated else '='} {' or '.join(self.wordings)}"


@dataclass(frozen=True)
class ParsedQuestion:
    """A structured query. Without a ``subject``, all filtered jobs are aggregated together."""

    subject: str | None
    measure: str
    filters: list[Filter]
    bounds: list[tuple[str, int]]
    counting: bool
    ascending: bool
    limit: int


def answer_question(warehouse: Warehouse, question: str) -> DataFrame:
    """Return up to ten subjects, ranked by the measure that the question asks about.

    ``scope`` lists the applied filters and bounds, so that users can check how the question was
    interpreted. Raises ``ValueError`` if the question cannot be fully parsed.
    """
    parsed = parse_question(warehouse, question)
    df = _aggregate_by_subject(warehouse, parsed)
    measure = parsed.measure
    for comparison, bound in parsed.bounds:
        df = df.where(COMPARISON_OPERATORS[comparison](F.col("value"), bound))
    if parsed.counting:
        measure = f"{parsed.subject}_count"
        df = df.agg(F.lit("all").alias("subject"), F.count("*").alias("value"))

    bounds = [
        f"{parsed.measure} {comparison} {bound}" for comparison, bound in parsed.bounds
    ]
    direction = F.asc_nulls_last if parsed.ascending else F.desc_nulls_last
    return top_n(
        df, [direction("value"), "subject"], parsed.limit, "answer_rank"
    ).select(
        F.lit(question).alias("question"),
        F.lit("; ".join([*map(str, parsed.filters), *bounds]) or "all jobs").alias(
            "scope"
        ),
        "answer_rank",
        "subject",
        F.lit(measure).alias("measure"),
        F.col("value").cast(schemas.MEAN),
    )


def parse_question(warehouse: Warehouse, question: str) -> ParsedQuestion:
    """Parse a question, raising ``ValueError`` if any part is unrecognised or unsupported."""
    normalized = re.sub(r"(?<=\d),(?=\d{3})", "", question.lower())
    tokens = re.findall(r"[^\W_]+", re.sub(r"\b(\d+)k\b", r"\g<1>000", normalized))
    text, placeholders = _substitute_placeholders(
        tokens, _find_dimension_names(warehouse, tokens)
    )

    bound_pattern = rf"({'|'.join(COMPARISON_OPERATORS)}) (\d+)"
    limit_pattern = r"(?:top|the|which) (\d+)"
    filter_pattern = rf"(?:({NEGATION_PATTERN}) (?:(?:of|in|at|on|for|from) )?)?(_\d+(?: (?:and |or )?_\d+)*)"
    if unknown_tokens := re.sub(
        rf"\b(?:{bound_pattern}|{limit_pattern}|{filter_pattern}|{KNOWN_WORDS_PATTERN})\b",
        "",
        text,
    ).split():
        raise ValueError(
            f"not understood: {' '.join(unknown_tokens)}; ask about skills, pay, sentiment, employers, "
            "places, roles or jobs, with names that the warehouse holds"
        )

    def find_matches(pattern: str) -> list:
        return re.findall(rf"\b(?:{pattern})\b", text)

    filters = list(_parse_filters(find_matches(filter_pattern), placeholders))
    bounds = find_matches(bound_pattern)
    group_subjects = _find_matching_patterns(
        SUBJECT_PATTERNS, text, after="(?:by|per|each|every) "
    )
    subject = next(
        iter(group_subjects or _find_matching_patterns(SUBJECT_PATTERNS, text)), None
    )
    if subject is None and any(
        job_filter.column == "role_name" for job_filter in filters
    ):
        subject = "role"
    measures = _find_matching_patterns(
        MEASURE_PATTERNS, re.sub(limit_pattern, "", text)
    )
    if len(measures) > 1 or len(group_subjects) > 1 or not (subject or measures):
        raise ValueError("ask about one subject and one measure at a time")
    measure = next(iter(measures), "job_count")
    if subject == "job":
        if measure not in ("avg_salary_max", "job_count") or measures == ["job_count"]:
            raise ValueError(
                "single jobs are ranked by their pay; ask about roles or employers"
            )
        measure = "salary_max"
    count_matches = subject and find_matches(
        rf"(?:{COUNT_PATTERN}) (?:_\d+ )*(?:{SUBJECT_PATTERNS[subject]})"
    )
    return ParsedQuestion(
        subject,
        measure,
        filters,
        [(comparison, int(number)) for comparison, number in bounds],
        counting=not group_subjects and bool(count_matches),
        ascending=bool(find_matches(f"(?<!at )(?:{ASCENDING_PATTERN})")),
        limit=min([rankings.MAX_ANSWER_ROWS, *map(int, find_matches(limit_pattern))]),
    )


def _find_matching_patterns(
    patterns: dict[str, str], text: str, after: str = ""
) -> list[str]:
    """Return the names of the patterns that match ``text``, in order of appearance."""
    matches = {
        name: re.search(rf"\b{after}(?:{pattern})\b", text)
        for name, pattern in patterns.items()
    }
    return sorted(filter(matches.get, matches), key=lambda name: matches[name].start())


def _substitute_placeholders(
    tokens: list[str], names: dict[range, tuple]
) -> tuple[str, dict]:
    """Replace each dimension name, year and work type with a ``_<position>`` placeholder.

    Returns the rewritten question and a mapping from placeholder to ``(column, value)``.
    """
    output_tokens, placeholders = list(tokens), {}
    for index, token in enumerate(tokens):
        is_bound = " ".join(tokens[:index]).endswith(tuple(COMPARISON_OPERATORS))
        if not any(index in span for span in names) and not is_bound:
            if token in WORK_TYPES or re.fullmatch("(19|20)[0-9]{2}", token):
                names[range(index, index + 1)] = (
                    "year" if token.isdigit() else "work_type",
                    token,
                )
    for span, name in names.items():
        output_tokens[span.start : span.stop] = [
            f"_{span.start}",
            *[""] * (len(span) - 1),
        ]
        placeholders[output_tokens[span.start]] = name
    return " ".join(filter(None, output_tokens)), placeholders


def _parse_filters(
    clauses: list[tuple[str, str]], placeholders: dict
) -> Iterator[Filter]:
    """Build filters from the matched filter clauses.

    Values of the same column are combined with OR, except skills that are not joined by "or",
    which are combined with AND. A negation applies to the values of the same column that directly
    follow it.
    """
    groups: dict[tuple, list[str]] = {}
    for negation, clause in clauses:
        column_values = [
            placeholders[token] for token in clause.split() if token in placeholders
        ]
        for column, value in column_values:
            is_required = column == "skill_name" and " or " not in clause
            key = (
                column,
                bool(negation) and column == column_values[0][0],
                is_required and value,
            )
            groups.setdefault(key, []).append(value)
    return (Filter(key[0], tuple(values), key[1]) for key, values in groups.items())


def _normalize_text(column: str) -> Column:
    return F.array_join(words(column), " ")


def _find_dimension_names(
    warehouse: Warehouse, tokens: list[str]
) -> dict[range, tuple[str, str]]:
    """Map each token span that matches a dimension name to its ``(column, value)``.

    Plural forms also match, and the longest match takes precedence when spans overlap. The number
    of rows collected to the driver is bounded by the length of the question.
    """
    spans = {}
    for start in range(len(tokens)):
        for stop in range(start + 1, len(tokens) + 1):
            ngram = " ".join(tokens[start:stop])
            if (
                not re.fullmatch(KNOWN_WORDS_PATTERN, ngram)
                and len(ngram) <= schemas.MAX_NAME_LENGTH
            ):
                spans.setdefault(ngram.removesuffix("s") or ngram, range(start, stop))
                spans[ngram] = range(start, stop)
    ngrams = F.explode(F.split(F.lit("\n".join(spans)), "\n")).alias("wording")
    dimension_names = union_all(
        warehouse[dimension.table].select(
            F.lit(rank).alias("rank"), _normalize_text(column).alias("wording")
        )
        for rank, (column, dimension) in enumerate(DIMENSION_BY_COLUMN.items())
    )
    candidates = warehouse.spark.range(1).select(ngrams).where("wording != ''")
    matches = (
        dimension_names.join(candidates, "wording", "left_semi").distinct().collect()
    )

    names_by_span, matched_positions = {}, set()
    for ngram, rank in sorted(
        matches, key=lambda row: (-len(spans[row[0]]), row[1], row[0])
    ):
        if matched_positions.isdisjoint(spans[ngram]):
            matched_positions.update(spans[ngram])
            names_by_span[spans[ngram]] = list(DIMENSION_BY_COLUMN)[rank], ngram
    return names_by_span


def _apply_filter(warehouse: Warehouse, job_filter: Filter) -> Warehouse:
    """Filter the jobs. A null value (e.g. location) matches neither a filter nor its negation."""
    matches = _normalize_text(job_filter.column).isin(*job_filter.wordings)
    predicate = ~matches if job_filter.negated else matches
    if job_filter.column == "work_type":
        return warehouse.replacing(fact_job=warehouse.fact_job.where(predicate))
    if job_filter.column == "year":
        dates = warehouse.dim_date.withColumn(
            "year", F.date_format("full_date", "yyyy")
        )
        return searches.filter_by_values(warehouse, "date_id", dates.where(predicate))
    if job_filter.column == "skill_name":
        links = warehouse.job_skill.join(
            warehouse.dim_skill.where(matches), "skill_id", "semi"
        )
        job_ids = links.select("job_id").distinct()
        join_type = "anti" if job_filter.negated else "semi"
        return warehouse.replacing(
            fact_job=warehouse.fact_job.join(job_ids, "job_id", join_type)
        )
    dimension = DIMENSION_BY_COLUMN[job_filter.column]
    return searches.filter_by_values(
        warehouse, dimension.id, warehouse[dimension.table].where(predicate)
    )


def _aggregate(measure: str) -> Column:
    if measure.startswith("avg_"):
        return decimal_mean(measure.removeprefix("avg_"))
    if measure == "job_count":
        return F.count("job_id")
    return F.count_if(name_key("sentiment_label") == measure.removesuffix("_count"))


def _aggregate_by_subject(warehouse: Warehouse, parsed: ParsedQuestion) -> DataFrame:
    """Apply the filters and compute the measure's ``value`` for each ``subject``."""
    for job_filter in parsed.filters:
        warehouse = _apply_filter(warehouse, job_filter)
    if parsed.subject == "job":
        label = F.concat_ws(", ", "job_title", "company_name", "city")
        return (
            searches.build_listing(warehouse)
            .select(label, "salary_max")
            .toDF("subject", "value")
        )

    jobs = warehouse.fact_job
    value = _aggregate(parsed.measure).alias("value")
    if parsed.subject is None:
        return jobs.agg(F.lit("all").alias("subject"), value)
    if parsed.subject == "country":
        jobs_with_country = jobs.join(
            rankings.get_location_countries(warehouse), "location_id"
        )
        return jobs_with_country.groupBy(F.col("country").alias("subject")).agg(value)
    if parsed.subject == "skill":
        jobs = _aggregate_by_skill(warehouse, parsed)
    dimension = DIMENSION_BY_SUBJECT[parsed.subject]
    aggregated = (
        jobs.groupBy(dimension.id)
        .agg(value)
        .join(warehouse[dimension.table], dimension.id)
    )
    return aggregated.select(dimension.label().alias("subject"), "value")


def _aggregate_by_skill(warehouse: Warehouse, parsed: ParsedQuestion) -> DataFrame:
    """Return the job-skill rows to aggregate.

    ``job_count`` includes duplicate links, as in the rankings; other measures deduplicate them.
    """
    links = warehouse.job_skill.select("job_id", "skill_id")
    if parsed.measure != "job_count":
        return links.distinct().join(warehouse.fact_job, "job_id")
    return (
        rankings.restrict_skill_links(warehouse).job_skill if parsed.filters else links
    )
