"""Job search filters.

A search returns a warehouse filtered to the matching jobs, so searches can be chained and passed
to any view or ranking. Names are matched in the dimension tables, so the fact table, which grows
with the data, only needs to be filtered by id.
"""

import calendar
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.functions.names import name_matches, name_key
from hirelake.operators.dimensions import COMPANY, LOCATION, PORTAL, ROLE, Dimension
from hirelake.reports import views
from hirelake.runtime import materialize, union_all
from hirelake.sources import clustered
from hirelake.warehouse import Warehouse

JOB_FILTERS = ("sentiment_label", "work_type")
SEARCHED_DIMENSIONS = (COMPANY, LOCATION, ROLE, PORTAL)

LISTING_COLUMNS = (
    "job_id",
    "job_title",
    "company_name",
    "city",
    "country",
    "role_name",
    "salary_min",
    "salary_max",
    "work_type",
    "sentiment_label",
)


def build_listing(warehouse: Warehouse, *extra_dimensions: Dimension) -> DataFrame:
    """Select the job listing columns, preceded by the name columns of any ``extra_dimensions``."""
    jobs = views.with_dimensions(
        warehouse, [COMPANY, LOCATION, ROLE, *extra_dimensions]
    )
    return jobs.selectExpr(
        *(name for dimension in extra_dimensions for name in dimension.names),
        *LISTING_COLUMNS,
    )


def _semi_join(
    warehouse: Warehouse, table: str, join_key: str, values: DataFrame
) -> DataFrame:
    """Semi join a table to ``values``, pushing down a range filter if it is sorted by the key."""
    df = warehouse[table]
    if join_key in clustered.SORT_ORDERS[table][:-1] and clustered.is_clustered(
        warehouse
    ):
        min_key, max_key = values.agg(F.min(join_key), F.max(join_key)).first()
        df = df.where(F.col(join_key).between(min_key, max_key))
    return df.join(values, join_key, "left_semi")


def _lookup_by_name(
    df: DataFrame, column: str, key_column: str, name: str
) -> DataFrame:
    key = name_key(F.lit(name))
    return clustered.filter_by_key_range(df, key_column, key, key).where(
        name_matches(column, name)
    )


def filter_by_values(warehouse: Warehouse, column: str, values: DataFrame) -> Warehouse:
    """Keep the jobs whose ``column`` value appears in ``values``."""
    return warehouse.replacing(
        fact_job=_semi_join(warehouse, "fact_job", column, values)
    )


def matching(warehouse: Warehouse, **filters: str | None) -> Warehouse:
    """Keep the jobs that match all filters, ignoring case and trailing spaces.

    Supported filters are ``company_name``, ``city``, ``country``, ``role_name``, ``portal_name``,
    ``sentiment_label`` and ``work_type``. Filters set to None are ignored.
    """
    supported = {
        *JOB_FILTERS,
        *(name for dimension in SEARCHED_DIMENSIONS for name in dimension.names),
    }
    if unknown := filters.keys() - supported:
        raise ValueError(
            f"cannot search by {sorted(unknown)}; choose from {sorted(supported)}"
        )

    def apply_filters(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        for column in columns:
            if filters.get(column) is not None:
                df = df.where(name_matches(column, filters[column]))
        return df

    filtered = warehouse.replacing(
        fact_job=apply_filters(warehouse.fact_job, JOB_FILTERS)
    )
    for dimension in SEARCHED_DIMENSIONS:
        if any(filters.get(name) is not None for name in dimension.names):
            filtered = filter_by_values(
                filtered,
                dimension.id,
                apply_filters(warehouse[dimension.table], dimension.names),
            )
    return filtered


def filter_by_date_range(
    warehouse: Warehouse, start_date: date, end_date: date
) -> Warehouse:
    """Keep the jobs posted between ``start_date`` and ``end_date``, inclusive.

    In a clustered warehouse, only the matching month partitions are read.
    """
    months = map(clustered.month_folder, (start_date, end_date))
    jobs = clustered.filter_by_key_range(
        warehouse.fact_job, clustered.POSTING_MONTH, *months
    )
    dates = warehouse.dim_date.where(F.col("full_date").between(start_date, end_date))
    return filter_by_values(warehouse.replacing(fact_job=jobs), "date_id", dates)


def filter_by_period(
    warehouse: Warehouse, year: int, month: int | None = None
) -> Warehouse:
    """Keep the jobs posted in the given year and, optionally, month."""
    end_month = month or 12
    end_date = date(year, end_month, calendar.monthrange(year, end_month)[1])
    return filter_by_date_range(warehouse, date(year, month or 1, 1), end_date)


def filter_by_skill_ids(warehouse: Warehouse, skills: DataFrame) -> Warehouse:
    """Keep the jobs linked to any ``skill_id`` in ``skills``."""
    links = _semi_join(warehouse, "job_skill", "skill_id", skills)
    return filter_by_values(warehouse, "job_id", links.select("job_id").distinct())


def filter_by_skill_name(warehouse: Warehouse, skill_name: str) -> Warehouse:
    """Keep the jobs linked to the named skill."""
    return filter_by_skill_ids(
        warehouse, warehouse.dim_skill.where(name_matches("skill_name", skill_name))
    )


def filter_by_phrase(warehouse: Warehouse, phrase: str) -> Warehouse:
    """Keep the jobs that have the given key phrase."""
    phrases = _lookup_by_name(
        warehouse.job_key_phrase, "phrase", clustered.PHRASE_KEY, phrase
    )
    return filter_by_values(warehouse, "job_id", phrases.select("job_id").distinct())


def get_entities_by_type(warehouse: Warehouse, entity_type: str) -> DataFrame:
    """Return the entity mentions of the given type, with their job titles."""
    mentions = _lookup_by_name(
        warehouse.job_entity, "entity_type", clustered.TYPE_KEY, entity_type
    )
    return views.job_entities(warehouse.replacing(job_entity=mentions))


def get_job_annotations(warehouse: Warehouse, job_ids: DataFrame) -> DataFrame:
    """Union the skills, key phrases and entities of the ``job_ids`` that exist in ``fact_job``."""
    null_confidence = F.lit(None).cast(schemas.SCORE)
    skills = warehouse.job_skill.join(warehouse.dim_skill, "skill_id")
    sources_by_kind = {
        "skill": (skills, "skill_name", "skill_category", null_confidence),
        "phrase": (warehouse.job_key_phrase, "phrase", "source_field", null_confidence),
        "entity": (
            warehouse.job_entity,
            "entity_name",
            "entity_type",
            F.col("confidence"),
        ),
    }
    annotations = union_all(
        df.select(
            "job_id",
            F.lit(kind).alias("kind"),
            F.col(annotation_column).alias("annotation"),
            F.col(detail_column).alias("detail"),
            confidence.alias("confidence"),
        )
        for kind, (
            df,
            annotation_column,
            detail_column,
            confidence,
        ) in sources_by_kind.items()
    )
    matched_jobs = filter_by_values(
        warehouse, "job_id", job_ids.select("job_id").distinct()
    ).fact_job
    # Materialize for size statistics, so a small id set is broadcast and child rows aren't shuffled.
    return annotations.join(
        materialize(matched_jobs.select("job_id")), "job_id", "left_semi"
    )
