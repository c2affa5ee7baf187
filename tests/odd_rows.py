"""Generators for small, seeded tables covering data quality edge cases. All data is synthetic."""

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

MAX_LENGTH_TEXT = "x" * 255
COMPANIES = [
    "Acme",
    "ACME ",
    " Acme",
    "Äcme",
    "äcme",
    "",
    "Zorvanth Staffing",
    MAX_LENGTH_TEXT,
    MAX_LENGTH_TEXT + "y",
]
CITIES = ["Oakham", "oakham ", "Port Quillam", "a, b", "a", ""]
COUNTRIES = ["Veldoria", "VELDORIA ", "Elbonia", "b, c", "c"]
ROLES = ["Nurse", "nurse  ", "Data Engineer", "Cook", "Émigré Aide"]
PORTALS = ["Board", "Tolvex Jobs", "tolvex jobs", "New Board"]
DAYS = [
    *map(
        date.fromisoformat,
        "2022-02-28 2022-11-30 2023-03-15 1970-01-01 2099-01-01".split(),
    )
]
SKILLS = [
    "Communication",
    "SQL",
    "sql",
    "C++",
    "Triage",
    "\tTriage",
    "Café Work",
    "Ledgers",
    "R&D",
]
SALARIES = [
    "$48K-$66K",
    "48.555-",
    "-70",
    "30-45-60",
    "1E2-5",
    "9" * 17 + "-1",
    "60",
    "",
    "5--3",
]
WORK_TYPES = ["Remote", "remote ", "Onsite", "", "w" * 101]
TITLES = ["Ward Nurse", "", "🙂" * 60, MAX_LENGTH_TEXT + "z"]
PHRASES = ["fair hiring policy", "Fair Hiring Policy ", 'say "hi"\\', "naïve plans", ""]
ENTITIES = [
    ("Acme", "Organization"),
    ("acme ", "ORGANIZATION"),
    ("Acme", "Product"),
    ("", "URL"),
]
PROFILES = [
    '{"Sector": " Care "}',
    '{"Sector": 7}',
    '{"Sector": "Ca',
    "prose",
    "",
    '["Sector"]',
]
PHONE_NUMBERS = [
    "+1 555 010 0001",
    "(1555) 0100001",
    "555 010 0002",
    "555 010 0003",
    "12345",
    "none",
]
TEXTS = [
    "A GREAT, calm team at Acme in Port Quillam; never stressful. Write to jobs@acme.example.",
    "Poor pay\nand long-term--odd -hours-. See https://acme.example/apply. 12 years of C++ & SQL",
    "greatness isn't great² · ΔΡΟΜΟΙ 東京 🙂 senior data engineer jobs, ledger auditing",
    "word " * 1100,
    "?!",
    "   ",
    "",
]
MALFORMED_PAYLOADS = [
    '[{"phrase": "cut',
    '{"phrase": "a", "entity": "a", "type": "b"}',
    "[1]",
    "[{}]",
    "",
]


def generate_edge_case_tables(
    seed: int, num_postings: int = 120
) -> dict[str, list[dict]]:
    """Generate rows for the two feed tables and ten warehouse tables, keyed by table name."""
    rng = Random(seed)

    def choice_or_null(values, null_rate=0.25):
        return None if rng.random() < null_rate else rng.choice(values)

    job_ids = [-3, 0, *range(5, 22), 2**40]
    postings = _generate_postings(rng, choice_or_null, job_ids, num_postings)
    return {
        "raw_postings": postings,
        "text_analyses": _generate_replies(rng, choice_or_null, postings),
        **_generate_dimensions(choice_or_null),
        **_jobs(choice_or_null, job_ids),
    }


def _generate_postings(rng, choice_or_null, job_ids, num_postings):
    def generate_skills_string():
        skills = rng.choices([*SKILLS, " Spark ", "", "(a", "b)"], k=rng.randint(1, 6))
        return rng.choice(
            [",".join(skills)] * 12 + [",", " ", "", f"SQL,{MAX_LENGTH_TEXT}y"]
        )

    coordinates = [51.5, -0.1234565, 999.9999994, math.nan] * 8 + [1000.0, math.inf]
    ingest_seqs = sorted(rng.sample(range(-50, 5000), num_postings - 1)) + [2**62]
    rows = [
        {
            "ingest_seq": ingest_seq,
            "received_at": datetime(2024, 3, 10, 2, 30)
            + timedelta(days=90 * i // num_postings),
            "job_id": choice_or_null([7] * 10 + job_ids, 0.03),
            "job_title": choice_or_null(TITLES),
            "company_name": choice_or_null(COMPANIES, 0.03),
            "company_size": choice_or_null([-1, 10, 50, 250], 0.5),
            "company_profile": choice_or_null(PROFILES, 0.5),
            "city": choice_or_null(CITIES, 0.03),
            "country": choice_or_null(COUNTRIES, 0.03),
            "latitude": choice_or_null(coordinates),
            "longitude": choice_or_null(coordinates),
            "role_name": choice_or_null(ROLES, 0.03),
            "portal_name": choice_or_null(PORTALS, 0.03),
            "posting_date": choice_or_null(DAYS),
            "salary_range": choice_or_null(SALARIES),
            "experience": choice_or_null(["2-4 years", "e" * 101]),
            "job_description": choice_or_null(TEXTS),
            "benefits": choice_or_null(["{'Rail Pass', 'Workers' Fund'}", "{}"]),
            "work_type": choice_or_null(WORK_TYPES, 0.6),
            "contact_number": choice_or_null(PHONE_NUMBERS),
            "skills_string": choice_or_null([generate_skills_string()]),
        }
        for i, ingest_seq in enumerate(ingest_seqs)
    ]
    return rng.sample(rows, len(rows))


def _generate_replies(rng, choice_or_null, postings):
    def generate_payload(generate_item):
        valid_json = json.dumps([generate_item() for _ in range(rng.randint(0, 4))])
        return choice_or_null(
            [rng.choice(MALFORMED_PAYLOADS) if rng.random() < 0.06 else valid_json]
        )

    def generate_phrase():
        optional_fields = rng.choice(
            [{}, {"source": None}, {"source": "Title", "other": [1]}]
        )
        return {"phrase": rng.choice(PHRASES), **optional_fields}

    def generate_entity():
        name, entity_type = rng.choice(ENTITIES)
        return {
            "entity": name,
            "type": entity_type,
            "confidence": choice_or_null([0.12345, 1, 0.5, 1e-05]),
        }

    probabilities = [
        (0.60004, 0.3, 0.09996),
        (0.02, 0.03, 0.95),
        (0.39994, 0.3, 0.3),
        (None, 0.5, None),
    ]
    delays = [
        timedelta(seconds=seconds) for seconds in (-1, 0, 90, 3600, 3601, 200_000)
    ]
    scores = [
        dict(zip(("positive", "neutral", "negative"), values))
        for values in probabilities
    ]
    rows = [
        {
            "ingest_seq": posting["ingest_seq"],
            "job_id": posting["job_id"],
            "replied_at": posting["received_at"] + rng.choice(delays),
            "error_code": choice_or_null(["CallFailed"], 0.9),
            "sentiment": choice_or_null(
                ["positive", "neutral", "negative", "mixed", "NEUTRAL "]
            ),
            "confidence_scores": choice_or_null(scores),
            "key_phrases_json": generate_payload(generate_phrase),
            "entities_json": generate_payload(generate_entity),
        }
        for posting in postings
        if rng.random() < 0.7
    ]
    return rows + rows[::9]


def _generate_dimensions(choice_or_null):
    ids = [9, 2, 5, 2**33, 3, 4, 7]
    coordinates = [
        (0, "179.9"),
        ("0.1", "-179.9"),
        (90, 0),
        ("89.9", 170),
        (None, 3),
        (91, 0),
        (0, 179),
    ]
    return {
        "dim_company": [
            {
                "company_id": company_id,
                "company_name": name,
                "company_size": choice_or_null([0, 49, 249, 250]),
                "company_profile": choice_or_null(PROFILES),
            }
            for company_id, name in zip(
                ids, ["Acme", "ACME ", COMPANIES[6], "Oak", "+", "B"]
            )
        ],
        "dim_location": [
            {
                "location_id": location_id,
                "city": choice_or_null(CITIES, 0),
                "country": choice_or_null(COUNTRIES, 0),
                "latitude": latitude and Decimal(latitude),
                "longitude": Decimal(longitude),
            }
            for location_id, (latitude, longitude) in zip(ids, coordinates)
        ],
        "dim_role": [
            {"role_id": role_id, "role_name": name}
            for role_id, name in zip(ids, ROLES[:3])
        ],
        "dim_portal": [
            {"portal_id": portal_id, "portal_name": name}
            for portal_id, name in zip(ids, PORTALS[:3])
        ],
        "dim_date": [
            {
                "date_id": date_id,
                "full_date": day,
                "month_name": choice_or_null(["Feb"]),
            }
            for date_id, day in zip(ids, [*DAYS[:3], DAYS[0], None])
        ],
        "dim_skill": [
            {
                "skill_id": skill_id,
                "skill_name": name,
                "skill_category": choice_or_null(["Data", "Care"]),
            }
            for skill_id, name in zip(ids, SKILLS[:5] + ["Unused"])
        ],
    }


def _jobs(choice_or_null, job_ids):
    foreign_keys = [9, 2, 5, 2**33, 3, 404]
    salaries = [
        Decimal(text) for text in ("0", "40000.01", "55000", "70000", "61000000")
    ]
    parent_job_ids = [7] * 6 + job_ids[:16] + [404]
    return {
        "fact_job": [
            {
                "job_id": job_id,
                **{
                    f"{dimension}_id": choice_or_null(foreign_keys, 0.1)
                    for dimension in ("company", "location", "role", "portal", "date")
                },
                "job_title": choice_or_null(TITLES[:3]),
                "job_description": choice_or_null(TEXTS),
                "salary_min": choice_or_null(salaries[:3], 0.1),
                "salary_max": choice_or_null(salaries, 0.1),
                "work_type": choice_or_null(WORK_TYPES[:4]),
                "contact_number": choice_or_null(PHONE_NUMBERS),
                "sentiment_score": choice_or_null(
                    [Decimal("0.3333"), Decimal("0.9501")]
                ),
                "sentiment_label": choice_or_null(
                    ["Positive", "positive ", "Negative", "Other"]
                ),
            }
            for job_id in [*job_ids[:14], *range(100, 110)]
        ],
        "job_skill": [
            {
                "job_skill_id": 3 * i,
                "job_id": choice_or_null(parent_job_ids, 0.1),
                "skill_id": choice_or_null(foreign_keys, 0.1),
            }
            for i in range(110)
        ],
        "job_key_phrase": [
            {
                "phrase_id": 500 - i,
                "job_id": choice_or_null(parent_job_ids, 0.1),
                "phrase": choice_or_null(PHRASES, 0.1),
                "source_field": choice_or_null(["Job Description"]),
            }
            for i in range(70)
        ],
        "job_entity": [
            {
                "entity_id": 2 * i,
                "job_id": choice_or_null(parent_job_ids, 0.1),
                **dict(
                    zip(
                        ("entity_name", "entity_type"),
                        choice_or_null(ENTITIES, 0.1) or (),
                    )
                ),
                "confidence": choice_or_null([Decimal("0.9")]),
            }
            for i in range(60)
        ],
    }
