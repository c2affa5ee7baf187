"""Schema definitions and text length limits for the feed and the warehouse."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
COORDINATE = DecimalType(9, 6)
SCORE = DecimalType(5, 4)
MEAN = DecimalType(38, 6)


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType(schema.fields + make_schema(**columns).fields)


RAW_POSTINGS = make_schema(
    ingest_seq=BIGINT,
    received_at=TIMESTAMP_NTZ,
    job_id=BIGINT,
    job_title=TEXT,
    company_name=TEXT,
    company_size=INT,
    company_profile=TEXT,
    city=TEXT,
    country=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    role_name=TEXT,
    portal_name=TEXT,
    posting_date=DATE,
    salary_range=TEXT,
    experience=TEXT,
    qualifications=TEXT,
    job_description=TEXT,
    benefits=TEXT,
    work_type=TEXT,
    preference=TEXT,
    contact_person=TEXT,
    contact_number=TEXT,
    responsibilities=TEXT,
    skills_string=TEXT,
)

TEXT_ANALYSES = make_schema(
    ingest_seq=BIGINT,
    job_id=BIGINT,
    replied_at=TIMESTAMP_NTZ,
    error_code=TEXT,
    sentiment=TEXT,
    confidence_scores=make_schema(positive=DOUBLE, neutral=DOUBLE, negative=DOUBLE),
    key_phrases_json=TEXT,
    entities_json=TEXT,
)

FEED_SCHEMAS = {"raw_postings": RAW_POSTINGS, "text_analyses": TEXT_ANALYSES}

# The star schema. The first column of every table is its primary key.
STAR_SCHEMAS = {
    "dim_company": make_schema(
        company_id=BIGINT, company_name=TEXT, company_size=INT, company_profile=TEXT
    ),
    "dim_location": make_schema(
        location_id=BIGINT,
        city=TEXT,
        country=TEXT,
        latitude=COORDINATE,
        longitude=COORDINATE,
    ),
    "dim_role": make_schema(role_id=BIGINT, role_name=TEXT),
    "dim_portal": make_schema(portal_id=BIGINT, portal_name=TEXT),
    "dim_date": make_schema(
        date_id=BIGINT,
        full_date=DATE,
        month_name=TEXT,
        year_number=INT,
        day_of_week=TEXT,
    ),
    "dim_skill": make_schema(skill_id=BIGINT, skill_name=TEXT, skill_category=TEXT),
    "fact_job": make_schema(
        job_id=BIGINT,
        company_id=BIGINT,
        location_id=BIGINT,
        role_id=BIGINT,
        portal_id=BIGINT,
        date_id=BIGINT,
        job_title=TEXT,
        job_description=TEXT,
        experience=TEXT,
        qualifications=TEXT,
        salary_min=MONEY,
        salary_max=MONEY,
        work_type=TEXT,
        preference=TEXT,
        benefits=TEXT,
        contact_person=TEXT,
        contact_number=TEXT,
        responsibilities=TEXT,
        sentiment_score=SCORE,
        sentiment_label=TEXT,
    ),
    "job_skill": make_schema(job_skill_id=BIGINT, job_id=BIGINT, skill_id=BIGINT),
    "job_key_phrase": make_schema(
        phrase_id=BIGINT, job_id=BIGINT, phrase=TEXT, source_field=TEXT
    ),
    "job_entity": make_schema(
        entity_id=BIGINT,
        job_id=BIGINT,
        entity_name=TEXT,
        entity_type=TEXT,
        confidence=SCORE,
    ),
}

# Maps each child table of fact_job to the measure name that reports use for its row count.
CHILD_MEASURES = {
    "job_skill": "skill_links",
    "job_key_phrase": "key_phrases",
    "job_entity": "entities",
}
JOB_TABLES = ("fact_job", *CHILD_MEASURES)

AUDIT_LOG = make_schema(
    log_id=BIGINT,
    table_name=TEXT,
    operation=TEXT,
    record_id=BIGINT,
    changed_by=TEXT,
    changed_at=TIMESTAMP_NTZ,
    details=TEXT,
)

WAREHOUSE_SCHEMAS = {**STAR_SCHEMAS, "audit_log": AUDIT_LOG}

REJECTED_POSTINGS = extend_schema(
    RAW_POSTINGS,
    unreadable=MapType(TEXT, TEXT),
    key_phrases_json=TEXT,
    entities_json=TEXT,
    reasons=ArrayType(TEXT),
)

# Types of the text analysis columns that enrich a posting during a load.
KEY_PHRASES = ArrayType(make_schema(phrase=TEXT, source_field=TEXT))
ENTITIES = ArrayType(make_schema(entity_name=TEXT, entity_type=TEXT, confidence=SCORE))

# Maximum lengths, in characters. Posting columns are truncated; a posting is rejected if a skill,
# phrase or entity exceeds its limit.
MAX_NAME_LENGTH = 255
MAX_ENTITY_TYPE_LENGTH = 100
MAX_POSTING_LENGTHS = {
    "job_title": 255,
    "company_name": 255,
    "city": 255,
    "country": 255,
    "role_name": 255,
    "portal_name": 255,
    "salary_range": 255,
    "experience": 100,
    "work_type": 100,
    "preference": 255,
    "contact_person": 255,
    "contact_number": 50,
}


def primary_key(table: str) -> str:
    """Return the name of a warehouse table's primary key column."""
    return WAREHOUSE_SCHEMAS[table].names[0]
