"""CLI tests for building a warehouse from a CSV export, querying it and maintaining it."""

import pytest

from hirelake.cli import main
from hirelake.warehouse import Warehouse
from tests.support import to_multiset, posting, make_postings_df, write_data_folder

# Synthetic test data.
EXPORT_CSV = """Job Id,Company,location,Country,Role,Job Portal,Salary Range,skills,Job Description
1,Acme,Oakham,Elbonia,Nurse,Board,$40K-$50K,"Triage, SQL","A calm team.
Night shifts at Acme."
2,Oak,Yew,Ruria,Cook,Board,$30K-$35K,SQL,
three,Oak,Yew,Ruria,Cook,Board,,,
"""


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command: str, *args: object) -> str:
        assert main([command, str(tmp_path / "jobs"), *map(str, args)]) == 0
        return capsys.readouterr().out

    return run_command


def test_loads_queries_and_maintains_warehouse_end_to_end(spark, tmp_path, run):
    (tmp_path / "export.csv").write_text(EXPORT_CSV)
    assert "loaded=2, rejected=1, jobs=2, skill_links=3" in run(
        "analyse", tmp_path / "export.csv"
    )
    assert "50000" in run("ask", "What does a nurse earn?")
    statement = "SELECT phrase FROM job_key_phrases WHERE job_id = :job"
    assert "night shifts" in run("sql", statement, "--param", "job", 1)

    assert "Job Deleted" in run("delete", 1)
    assert "Skill Deleted: Triage" in run("purge")
    assert "audit_log" in run("compact")
    assert "all keys hold" in run("check")
    run("report", "top_skills", "--output", tmp_path / "top")
    assert to_multiset(spark.read.parquet(str(tmp_path / "top"))) == to_multiset(
        [(2, "SQL", 1, 1)]
    )
    log_ids = to_multiset(
        Warehouse.open(spark, str(tmp_path / "jobs")).audit_log, "log_id"
    )
    assert log_ids == to_multiset((i + 1,) for i in range(13 + 1 + 4))


def test_missing_store_path_is_reported_and_not_created(spark, tmp_path, caplog):
    assert main(["purge", str(tmp_path / "absent")]) == 1
    assert "no warehouse store" in caplog.text
    assert not (tmp_path / "absent").exists()


def test_check_fails_on_foreign_key_violation(spark, tmp_path, capsys):
    assert main(["check", write_data_folder(tmp_path, job_skill=[(1, 404, None)])]) == 1
    assert capsys.readouterr().out == "job_skill foreign_key (job_id): 1 rows\n"


def test_follow_analyses_and_loads_incoming_files(spark, tmp_path, run):
    incoming_df = make_postings_df(
        spark, [posting(1, job_description="Harsh night shifts")]
    )
    incoming_df.write.parquet(str(tmp_path / "inbox"))
    run("follow", tmp_path / "inbox", "--analyse", "--score-mode", "polarity")
    assert "Negative" in run("sql", "SELECT sentiment_label FROM job_details")
    assert "harsh night shifts" in run("report", "job_key_phrases")
