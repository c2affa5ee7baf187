"""Round-trip tests for landing files, databases and the clustered store."""

import math
import uuid
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyarrow import csv

from hirelake import schemas
from hirelake.plans.load import CORRUPT_RECORDS_TABLE, load, load_source
from hirelake.plans.maintenance import remove_jobs
from hirelake.reports import searches
from hirelake.sources import database
from hirelake.sources.clustered import write_clustered_store
from hirelake.sources.database import Database, export_warehouse, session_database
from hirelake.sources.exports import read_source
from hirelake.sources.files import ingest, read_landing_files, write_landing_files
from hirelake.warehouse import Warehouse
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    to_multiset,
    make_df,
    posting,
    make_postings_df,
    make_replies_df,
    make_reply,
    sum_scan_metric,
    make_warehouse,
    write_data_folder,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "null",
    '""',
    'a,"b"\\',
    "\\N",
    "#one\r\ntwo\rthree\n",
    "é" * 9999,
]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.open(
        spark,
        write_data_folder(tmp_path / "data", **generate_edge_case_tables(seed=11)),
    )


def test_landing_files_round_trip_and_corrupt_records_are_quarantined(spark, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        posting(
            i,
            received_at=timestamp,
            latitude=math.nan,
            job_title=text,
            skills_string=text,
        )
        for i, text in enumerate(EDGE_CASE_TEXTS, 10_000)
    ]
    postings_df = make_postings_df(
        spark, rows + generate_edge_case_tables(seed=11)["raw_postings"]
    )
    # These records are intentionally malformed.
    header = ",".join(schemas.RAW_POSTINGS.names)
    corrupt_records = {"csv": "1,,oops" + "," * 22, "json": '{"job_id": "oops"}'}
    folders = {
        file_format: str(tmp_path / file_format) for file_format in corrupt_records
    }
    for file_format, record in corrupt_records.items():
        write_landing_files(postings_df, folders[file_format], file_format)
        (tmp_path / file_format / "bad").write_text(
            f"{header}\n{record}" if file_format == "csv" else record
        )

    table = f"landed_{uuid.uuid4().hex}"
    ingested = ingest(spark, folders, table, str(tmp_path / "out"))
    for file_format in corrupt_records:
        actual_df = (
            spark.table(table)
            .where(f"file_format = '{file_format}'")
            .drop("file_format")
        )
        assert to_multiset(actual_df) == to_multiset(postings_df)
    quarantined = to_multiset(
        ingested.damaged, "file_format", "raw_text", "endswith(file_name, '/bad')"
    )
    assert quarantined == to_multiset(
        (file_format, record, True) for file_format, record in corrupt_records.items()
    )


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text(
        ",".join(reversed(schemas.RAW_POSTINGS.names)) + "\n"
    )
    with pytest.raises(Py4JJavaError, match="header"):
        read_landing_files(spark, str(tmp_path), "csv").collect()


def test_missing_and_empty_sources_raise_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_source(spark, str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError):
        read_source(spark, "absent_table")
    with pytest.raises(ValueError, match="no postings"):
        read_source(spark, f"{write_data_folder(tmp_path)}/raw_postings.parquet")


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_ingest_order_follows_file_name_and_row_position_regardless_of_size(
    spark, tmp_path, kind
):
    titles = {
        "a": ["first", "second"],
        "b": [f"third {i:04d}" for i in range(3000)],
        "c": ["z"],
    }
    for name, values in titles.items():
        table = pa.table({"Job Id": [1] * len(values), "Job Title": values})
        (pq.write_table if kind == "parquet" else csv.write_csv)(
            table, tmp_path / f"{name}.{kind}"
        )
    ingested_rows = (
        read_source(spark, str(tmp_path)).postings.orderBy("ingest_seq").collect()
    )
    assert [row["Job Title"] for row in ingested_rows] == sum(titles.values(), [])


def test_corrupt_source_records_are_quarantined_and_counted(spark, tmp_path, store):
    # The last two records are intentionally malformed.
    records = [
        "1,Acme,Yew,Ruria,Cook,Board",
        "2,,Yew,Ruria,Cook,Board",
        "3,Acme",
        "4,a,b,c,d,e,f",
    ]
    header = "Job Id,Company,location,Country,Role,Job Portal"
    (tmp_path / "jobs.csv").write_text("\n".join([header, *records]))
    report = load_source(spark, str(tmp_path / "jobs.csv"), store.root)
    assert (report.loaded, report.rejected, report.damaged) == (1, 1, 2)
    quarantined = to_multiset(
        store.latest().read(CORRUPT_RECORDS_TABLE), "right(file_name, 8)", "raw_text"
    )
    assert quarantined == to_multiset(("jobs.csv", record) for record in records[2:])


def test_failed_export_preserves_published_tables_and_constraints(spark):
    tables = {"dim_role": [(1, "Cook")], "fact_job": [{"job_id": 5, "role_id": 1}]}
    with session_database(spark) as embedded_db:
        export_warehouse(make_warehouse(spark, **tables), embedded_db, all_keys=True)
        invalid_warehouse = make_warehouse(
            spark, **tables | {"dim_role": [(2, "Nurse")]}
        )
        with pytest.raises(Py4JJavaError, match="(?i)foreign key"):
            export_warehouse(invalid_warehouse, embedded_db, all_keys=True)
        roles_df = database.read_database_table(spark, embedded_db, "dim_role", (1, 2))
        assert to_multiset(roles_df) == to_multiset(tables["dim_role"])
        constraints_df = (
            spark.read.format("jdbc")
            .options(**embedded_db.options("sys.sysconstraints"))
            .load()
        )
        assert to_multiset(constraints_df, "type") == {("P",): 10, ("U",): 6, ("F",): 9}


def test_database_config_error_names_missing_setting(spark):
    with pytest.raises(ValueError, match="url"):
        Database.configured(spark)
    # The URL and user are dummy values.
    with pytest.raises(ValueError, match="password"):
        Database("jdbc:postgresql://db.example/jobs", user="analyst")


def test_export_reruns_when_task_retry_duplicates_rows(spark, warehouse, monkeypatch):
    original_read = database.read_database_table
    tables_read = []

    def read_with_duplicates_once(spark, target, table, *options):
        tables_read.append(table)
        df = original_read(spark, target, table, *options)
        return (
            df.union(df)
            if table == "job_skill" and tables_read.count(table) == 1
            else df
        )

    monkeypatch.setattr(database, "read_database_table", read_with_duplicates_once)
    with session_database(spark) as embedded_db:
        export_profile = database.profile_columns(
            export_warehouse(warehouse, embedded_db)
        )
    assert sorted(tables_read) == sorted([*schemas.STAR_SCHEMAS, "job_skill"])
    source_profile = database.profile_columns(
        {name: warehouse[name] for name in schemas.STAR_SCHEMAS}
    )
    assert to_multiset(export_profile) == to_multiset(source_profile)


def test_clustered_store_preserves_rows_and_prunes_month_partitions(warehouse, store):
    clustered = Warehouse.at(write_clustered_store(warehouse, store))
    for name, schema in schemas.STAR_SCHEMAS.items():
        assert to_multiset(clustered[name], *schema.names) == to_multiset(
            warehouse[name]
        )
    for file in clustered.job_skill.inputFiles():
        skill_ids = [
            row.skill_id
            for row in clustered.spark.read.parquet(file).dropna().collect()
        ]
        assert skill_ids == sorted(skill_ids)
    skill_files_df = clustered.job_skill.selectExpr(
        "skill_id", "input_file_name()"
    ).distinct()
    assert set(to_multiset(skill_files_df, "skill_id").values()) == {1}

    date_range = date(2022, 11, 1), date(2022, 11, 30)
    november_df = searches.filter_by_period(clustered, 2022, 11).fact_job.select(
        "job_id"
    )
    assert to_multiset(november_df) == to_multiset(
        searches.filter_by_date_range(warehouse, *date_range).fact_job, "job_id"
    )
    partition_files = [
        file
        for file in clustered.fact_job.inputFiles()
        if "posting_month=2022-11" in file
    ]
    assert 0 < len(partition_files) < len(clustered.fact_job.inputFiles())
    assert sum_scan_metric(november_df, "numFiles") == len(partition_files) + len(
        clustered.dim_date.inputFiles()
    )


LOOKUPS = [
    lambda wh: searches.filter_by_skill_name(wh, "C++").fact_job,
    lambda wh: searches.filter_by_phrase(wh, "Naïve Plans ").fact_job,
    lambda wh: searches.get_entities_by_type(wh, "product"),
    lambda wh: searches.matching(wh, role_name="data engineer").fact_job,
]


def test_clustered_lookups_scan_fewer_rows_and_return_same_results(
    warehouse, store, as_if_large
):
    clustered = Warehouse.at(write_clustered_store(warehouse, store))
    for lookup in LOOKUPS:
        clustered_df, baseline_df = (
            lookup(wh).select("job_id") for wh in (clustered, warehouse)
        )
        assert to_multiset(clustered_df) == to_multiset(baseline_df) != {}
        assert sum_scan_metric(clustered_df, "numOutputRows") < sum_scan_metric(
            baseline_df, "numOutputRows"
        )


def test_loads_and_deletes_preserve_clustered_layout(spark, warehouse, store):
    postings_df = make_postings_df(
        spark, [posting(777, role_name="Data Engineer", skills_string="C++")]
    )
    replies_df = make_replies_df(
        spark, [make_reply(777, ["naïve plans"], [("Acme", "Product", 1)])]
    )
    initial_snapshot = write_clustered_store(warehouse, store)
    load(initial_snapshot, postings_df, replies_df)
    clustered = Warehouse.at(store.latest())
    for lookup in [*LOOKUPS, lambda wh: searches.filter_by_period(wh, 2024).fact_job]:
        assert (777,) in to_multiset(lookup(clustered), "job_id")

    remove_jobs(store.latest(), make_df(spark, "job_id bigint", [(7,)]))
    for snapshot in (store.at(2), store.at(3)):
        clustered, folders = Warehouse.at(snapshot), snapshot.tables["fact_job"].folders
        january_df = searches.filter_by_period(clustered, 2024, 1).fact_job.select(
            "job_id"
        )
        partition_files = [
            file for file in clustered.fact_job.inputFiles() if "month=2024-01" in file
        ]
        assert sum_scan_metric(january_df, "numFiles") == len(partition_files) + len(
            clustered.dim_date.inputFiles()
        )
        assert (
            len(set(initial_snapshot.tables["fact_job"].folders) - set(folders))
            <= 2
            < len(folders)
        )
        assert all(
            snapshot.tables[table].layout.sort_by for table in schemas.JOB_TABLES
        )
