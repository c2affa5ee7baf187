"""Reference loader that applies one posting at a time, used to verify the batch load."""

import json
import math
import re
from collections import Counter
from copy import deepcopy
from decimal import ROUND_HALF_UP, Decimal

from hirelake import schemas
from hirelake.sources.store import Snapshot
from tests.support import to_multiset

REQUIRED_COLUMNS = (
    "job_id",
    "company_name",
    "city",
    "country",
    "role_name",
    "portal_name",
)
NATURAL_KEYS = {
    "dim_company": ("company_name",),
    "dim_location": ("city", "country"),
    "dim_role": ("role_name",),
    "dim_portal": ("portal_name",),
    "dim_date": ("full_date",),
    "dim_skill": ("skill_name",),
    "job_skill": ("skill_id",),
    "job_key_phrase": ("phrase",),
    "job_entity": ("entity_name", "entity_type"),
}


def _to_decimal(number, precision: int, scale: int) -> Decimal:
    if math.isfinite(float(number)):
        rounded = Decimal(str(number)).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        if abs(rounded) < 10 ** (precision - scale):
            return rounded
    raise ValueError(f"{number} does not fit")


def _validate_length(value, max_length: int = 255) -> str:
    if not isinstance(value, str) or len(value) > max_length:
        raise ValueError(f"{value!r} is no storable text")
    return value


def _parse_salary_bound(side: str) -> Decimal | None:
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", side) and abs(float(side)) < 1e13:
        return _to_decimal(side, 18, 2) * 1000
    return None


def _parse_json_objects(payload: str) -> list[dict]:
    objects = json.loads(payload)
    if not isinstance(objects, list) or not all(
        isinstance(item, dict) for item in objects
    ):
        raise ValueError("not an array of objects")
    return objects


def _parse_child_lists(posting: dict, reply: dict) -> dict[str, list[dict]]:
    child_lists = {}
    if (posting.get("skills_string") or "").strip(" "):
        skills = [skill.strip(" ") for skill in posting["skills_string"].split(",")]
        child_lists["job_skill"] = [
            {"skill_name": _validate_length(skill)} for skill in skills if skill
        ]
    if reply.get("key_phrases_json") is not None:
        child_lists["job_key_phrase"] = [
            {
                "phrase": _validate_length(item.get("phrase")),
                "source_field": item.get("source") or "Description",
            }
            for item in _parse_json_objects(reply["key_phrases_json"])
        ]
    if reply.get("entities_json") is not None:
        child_lists["job_entity"] = [
            {
                "entity_name": _validate_length(item.get("entity")),
                "entity_type": _validate_length(item.get("type"), 100),
                "confidence": item.get("confidence")
                and _to_decimal(item["confidence"], 5, 4),
            }
            for item in _parse_json_objects(reply["entities_json"])
        ]
    return child_lists


def _parse_values(posting: dict, reply: dict) -> dict:
    values = {name: value for name, value in posting.items() if value is not None}
    if not values.keys() >= set(REQUIRED_COLUMNS):
        raise ValueError("incomplete")
    for name in values.keys() & schemas.MAX_POSTING_LENGTHS:
        values[name] = values[name][: schemas.MAX_POSTING_LENGTHS[name]]
    for name in values.keys() & {"latitude", "longitude"}:
        values[name] = (
            None if math.isnan(values[name]) else _to_decimal(values[name], 9, 6)
        )
    if posting_date := values.get("posting_date"):
        values |= {"full_date": posting_date, "year_number": posting_date.year}
        values |= {
            "month_name": f"{posting_date:%B}",
            "day_of_week": f"{posting_date:%A}",
        }
    if "-" in values.get("salary_range", ""):
        bounds = re.sub("[$Kk ]", "", values["salary_range"]).split("-", 1)
        values["salary_min"], values["salary_max"] = map(_parse_salary_bound, bounds)
    if "benefits" in values:
        values["benefits"] = re.sub("[{}']", "", values["benefits"])
    if reply.get("confidence_scores"):
        score = _to_decimal(
            max(filter(None, reply["confidence_scores"].values())), 5, 4
        )
        label_index = (score >= Decimal("0.4")) + (score > Decimal("0.6"))
        values["sentiment_score"] = score
        values["sentiment_label"] = ("Negative", "Neutral", "Positive")[label_index]
    return values


def _natural_key(table: str, row: dict) -> list:
    key_values = (row.get(name) for name in NATURAL_KEYS[table])
    return [
        value.rstrip(" ").lower() if isinstance(value, str) else value
        for value in key_values
    ]


def _update_attributes(table: str, row: dict, values: dict) -> None:
    attributes = set(schemas.STAR_SCHEMAS[table].names[1:]) - set(
        NATURAL_KEYS.get(table, ())
    )
    row.update(
        {name: values[name] for name in attributes if values.get(name) is not None}
    )


class ReferenceWarehouse:
    """Expected warehouse state after loading a feed.

    New child rows have no ID because the batch load may assign them arbitrary IDs.
    """

    def __init__(self, tables: dict[str, list[dict]], with_replies: bool = True):
        self.before = tables
        self.tables = {
            name: deepcopy(tables.get(name, [])) for name in schemas.WAREHOUSE_SCHEMAS
        }
        self.rejected = []
        replies = {
            row["ingest_seq"]: row for row in tables["text_analyses"] if with_replies
        }
        for posting in sorted(
            tables["raw_postings"], key=lambda row: row["ingest_seq"]
        ):
            reply = replies.get(posting["ingest_seq"], {})
            try:
                values, child_lists = _parse_values(posting, reply), _parse_child_lists(
                    posting, reply
                )
            except ValueError:
                self.rejected.append((posting["ingest_seq"],))
            else:
                self.now = posting["received_at"]
                self._apply(values, child_lists)

    def _log(self, table: str, is_new: bool, record_id: int, details: str) -> None:
        audit_log = self.tables["audit_log"]
        operation = "INSERT" if is_new else "UPDATE"
        entry = (
            len(audit_log) + 1,
            table,
            operation,
            record_id,
            "loader",
            self.now,
            details,
        )
        audit_log.append(dict(zip(schemas.AUDIT_LOG.names, entry)))

    def _get_or_create(self, table: str, values: dict) -> int:
        rows = self.tables[table]
        id_column = schemas.primary_key(table)
        matches = [
            row
            for row in rows
            if _natural_key(table, row) == _natural_key(table, values)
        ]
        if not matches:
            new_id = max((row[id_column] for row in rows), default=0) + 1
            rows.append(
                {id_column: new_id}
                | {name: values[name] for name in NATURAL_KEYS[table]}
            )
        row = min(matches or rows[-1:], key=lambda row: row[id_column])
        _update_attributes(table, row, values)
        label = ", ".join(str(row[name]) for name in NATURAL_KEYS[table])
        action = "Updated" if matches else "Added"
        self._log(
            table, not matches, row[id_column], f"{table[4:].title()} {action}: {label}"
        )
        return row[id_column]

    def _apply(self, values: dict, child_lists: dict[str, list[dict]]) -> None:
        foreign_keys = {"date_id": None}
        for table in list(NATURAL_KEYS)[: 5 if "full_date" in values else 4]:
            foreign_keys[schemas.primary_key(table)] = self._get_or_create(
                table, values
            )
        job_id, jobs = values["job_id"], self.tables["fact_job"]
        is_new = all(job["job_id"] != job_id for job in jobs)
        jobs += [{"job_id": job_id}] * is_new
        (job,) = (job for job in jobs if job["job_id"] == job_id)
        _update_attributes("fact_job", job, values)
        job.update(foreign_keys)
        insert_details = f"New Job Created: {(job.get('job_title') or '')[:50]}"
        update_details = f"Job Updated. Status: {job.get('work_type') or ''}"
        self._log(
            "fact_job", is_new, job_id, insert_details if is_new else update_details
        )
        for skill in child_lists.get("job_skill", []):
            skill["skill_id"] = self._get_or_create("dim_skill", skill)
        for table, child_rows in child_lists.items():
            self.tables[table] = [
                row for row in self.tables[table] if row["job_id"] != job_id
            ]
            self.tables[table] += [row | {"job_id": job_id} for row in child_rows]

    def assert_stored_in(self, snapshot: Snapshot) -> None:
        """Assert that the snapshot matches all expected tables.

        Child rows are compared by content, ignoring their IDs and any differences in
        case or trailing spaces in their natural keys.
        """
        for table in schemas.WAREHOUSE_SCHEMAS:
            actual_rows = [row.asDict() for row in snapshot.read(table).collect()]
            ids = {row[schemas.primary_key(table)] for row in actual_rows}
            assert len(ids - {None}) == len(actual_rows), table
            assert _table_multiset(table, actual_rows) == _table_multiset(
                table, self.tables[table]
            ), table
        assert to_multiset(
            snapshot.read("rejected_postings"), "ingest_seq"
        ) == to_multiset(self.rejected)


def _table_multiset(table: str, rows: list[dict]) -> Counter:
    if table in schemas.CHILD_MEASURES:
        extra_columns = ("job_id", "source_field", "confidence")
        return to_multiset(
            [*_natural_key(table, row), *map(row.get, extra_columns)] for row in rows
        )
    return to_multiset(
        [*map(row.get, schemas.WAREHOUSE_SCHEMAS[table].names)] for row in rows
    )
