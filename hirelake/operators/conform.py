"""Conform postings from any source to the loader's column names, types and lengths."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from hirelake import schemas

# Maps each loader column name to its header in the postings export.
SOURCE_COLUMN_NAMES = {
    "job_id": "Job Id",
    "job_title": "Job Title",
    "company_name": "Company",
    "company_size": "Company Size",
    "company_profile": "Company Profile",
    "city": "location",
    "country": "Country",
    "latitude": "latitude",
    "longitude": "longitude",
    "role_name": "Role",
    "portal_name": "Job Portal",
    "posting_date": "Job Posting Date",
    "salary_range": "Salary Range",
    "experience": "Experience",
    "qualifications": "Qualifications",
    "job_description": "Job Description",
    "benefits": "Benefits",
    "work_type": "Work Type",
    "preference": "Preference",
    "contact_person": "Contact Person",
    "contact_number": "Contact",
    "responsibilities": "Responsibilities",
    "skills_string": "skills",
}

COORDINATES = ("latitude", "longitude")


def to_feed_schema(source: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename and cast postings to the feed schema, accepting loader names or export headers.

    The job id column is required; other missing columns become null. ``received_at`` defaults to
    the current time. ``ingest_seq`` defaults to the job id, which must then be unique because there
    is no way to identify a job's latest posting. The added ``unreadable`` column maps each column
    that failed to cast to its raw value as a string. Extra columns are dropped unless listed in
    ``keep``.
    """
    source_fields = {field.name.lower(): field for field in source.schema}
    defaults = {"received_at": "localtimestamp()"}
    select_exprs, failure_exprs = [], []
    for field in schemas.RAW_POSTINGS:
        name = field.name
        target_type = field.dataType.simpleString()
        source_field = source_fields.get(name) or source_fields.get(
            SOURCE_COLUMN_NAMES.get(name, name).lower()
        )
        if source_field is None and name == "job_id":
            raise ValueError(f"the source has no job id column: {source.columns}")
        if source_field is None:
            value_expr = defaults.get(name, f"CAST(NULL AS {target_type})")
        elif source_field.dataType == field.dataType:
            value_expr = f"`{source_field.name}`"
        else:
            source_expr = f"`{source_field.name}`"
            if isinstance(source_field.dataType, (DoubleType, FloatType)):
                source_expr = f"nanvl({source_expr}, NULL)"
            value_expr = f"TRY_CAST({source_expr} AS {target_type})"
            failure_exprs.append(
                f"'{name}', IF({value_expr} IS NULL, CAST({source_expr} AS string), NULL)"
            )
        select_exprs.append(f"{value_expr} AS {name}")
    if failure_exprs:
        unreadable_expr = f"map_filter(map({', '.join(failure_exprs)}), (name, text) -> text IS NOT NULL)"
    else:
        unreadable_expr = "unreadable" if "unreadable" in source_fields else "map()"
    unreadable_expr = f"CAST({unreadable_expr} AS map<string,string>) AS unreadable"
    feed = source.selectExpr(*select_exprs, unreadable_expr, *keep)
    return feed if "ingest_seq" in source_fields else _with_ingest_seq_from_job_id(feed)


def _with_ingest_seq_from_job_id(feed: DataFrame) -> DataFrame:
    if (
        not feed.groupBy("job_id")
        .count()
        .where("job_id IS NOT NULL AND count > 1")
        .isEmpty()
    ):
        raise ValueError(
            "a source that repeats job ids needs ingest_seq, unless it is files"
        )
    # Postings without a job id are rejected downstream, so any high sequence number works.
    fallback_seq = F.pmod(F.xxhash64(*schemas.RAW_POSTINGS.names), F.lit(2**62)) + 2**62
    return feed.withColumn("ingest_seq", F.coalesce("job_id", fallback_seq))


def has_bad_coordinate() -> Column:
    """Check whether a non-null, non-NaN coordinate overflows the warehouse's coordinate type."""
    latitude_overflows, longitude_overflows = (
        F.isnotnull(name)
        & ~F.isnan(name)
        & F.isnull(F.col(name).try_cast(schemas.COORDINATE))
        for name in COORDINATES
    )
    return latitude_overflows | longitude_overflows


def has_cast_failure() -> Column:
    """Check whether `to_feed_schema` failed to cast any value in the row."""
    return F.size("unreadable") > 0


def coerce_to_warehouse_limits(feed: DataFrame) -> DataFrame:
    """Truncate text to the warehouse's limits and round coordinates to six decimal places.

    NaN coordinates become null.
    """
    truncated_text = {
        name: F.expr(f"left({name}, {size})")
        for name, size in schemas.MAX_POSTING_LENGTHS.items()
    }
    rounded_coordinates = {
        name: F.col(name).try_cast(schemas.COORDINATE) for name in COORDINATES
    }
    return feed.withColumns(truncated_text | rounded_coordinates)


def conform(source: DataFrame) -> DataFrame:
    """Conform each posting to warehouse types and limits; ``cast_failed`` flags a failed cast."""
    flagged = to_feed_schema(source).withColumn(
        "cast_failed", has_bad_coordinate() | has_cast_failure()
    )
    return coerce_to_warehouse_limits(flagged).drop("unreadable")
