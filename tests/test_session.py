"""Tests for the shared directory, the CLI and importing scraper directories."""

import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from prospectra import cli
from prospectra.registry import JOBS
from prospectra.session import (
    SHARED_DIR_CONFIG_KEY,
    checkpoint,
    new_shared_path,
    new_scratch_path,
    scratch_scope,
    get_shared_dir,
)
from prospectra.sources.tables import read_table
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import RUN_IDS, SITE, detail_page, link_fields


def test_checkpoints_and_outputs_use_shared_dir(spark):
    shared_dir = Path(spark.conf.get(SHARED_DIR_CONFIG_KEY))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    df = checkpoint(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - checkpoints_before and df.count() == 3
    assert Path(new_shared_path(spark)).parent == shared_dir


def test_scratch_scope_removes_only_its_own_intermediate_results(spark):
    existing_df = checkpoint(spark.range(3))
    result_path = new_shared_path(spark)
    paths_before = set(Path(get_shared_dir(spark)).glob("*/*"))
    with scratch_scope(spark):
        scratch_path = new_scratch_path(spark)
        checkpoint(existing_df.filter("id > 0")).write.parquet(scratch_path)
        spark.read.parquet(scratch_path).write.parquet(result_path)
    assert {
        path.parent
        for path in set(Path(get_shared_dir(spark)).glob("*/*")) - paths_before
    } == {Path(result_path)}
    assert (existing_df.count(), spark.read.parquet(result_path).count()) == (3, 2)


def test_shared_dir_config_is_required_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(cluster_session)


@pytest.fixture
def run_command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_list_command_describes_every_job(run_command, capsys):
    run_command("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS) and all(
        line.endswith(".") for line in lines
    )


def test_run_command_writes_outputs_and_result(
    run_command, awkward_dir, tmp_path, capsys
):
    run_command("run", "read_code_lists", "--data", awkward_dir, "--out", tmp_path)
    assert "program_code" in capsys.readouterr().out
    assert (tmp_path / "malformed_codes").exists() and (
        tmp_path / "results" / "read_code_lists"
    ).exists()
    with pytest.raises(SystemExit):
        run_command("run", "top_share", "--data", awkward_dir, "--run-id", RUN_IDS[0])


def test_import_command_creates_job_input_tables(spark, run_command, tmp_path):
    links = [link_fields("10102"), link_fields("10101")]
    page = dict(
        ramz_info=links[0],
        html_content=detail_page(university="جامعة"),
        scraped_at="2025-03-01T10:00:00.5",
    )
    exported_record = dict(
        ramz_code="10101",
        ramz_url="u",
        bac_type="T1",
        score_history={"2024": "99"},
        extraction_timestamp="t",
    )
    file_contents = {
        f"collected_ramz_links_{RUN_IDS[0]}.json": json.dumps(links, indent=2),
        f"raw_html_results_{RUN_IDS[0]}.json": json.dumps([page]),
        f"guide_data_{RUN_IDS[1]}.json": json.dumps([exported_record]),
        "institutions.json": json.dumps(
            [dict(university_name="U", table_institution="I", table_location="L")]
        ),
        "codes.csv": "name,code\nLaw,007",
        "images/campus.jpg": "<html>",
    }
    (tmp_path / "sites" / SITE / "images").mkdir(parents=True)
    for name, content in file_contents.items():
        (tmp_path / "sites" / SITE / name).write_text(content, encoding="utf-8")
    data_dir = tmp_path / "tables"
    run_command("import", tmp_path / "sites", "--data", data_dir)

    assert collect_sorted_tuples(
        JOBS["ordered_head"](spark, data_dir), "site", "run_id", "position", "ramz_code"
    ) == [
        (SITE, RUN_IDS[0], 1, "10102"),
        (SITE, RUN_IDS[0], 2, "10101"),
    ]
    assert collect_sorted_tuples(
        JOBS["label_value_rows"](spark, data_dir), "value"
    ) == [("جامعة",)]
    assert collect_sorted_tuples(
        JOBS["validate_scores"](spark, data_dir), "year_text", "score"
    ) == [("2024", 99)]
    assert collect_sorted_tuples(
        JOBS["read_code_lists"](spark, data_dir), "program_code"
    ) == [("007",)]
    assert collect_sorted_tuples(
        JOBS["asset_type_audit"](spark, data_dir), "detected_type", "mismatch"
    ) == [("html", True)]
    assert collect_sorted_tuples(read_table(spark, data_dir, "assets"), "path") == [
        ("images/campus.jpg",)
    ]
    assert collect_sorted_tuples(
        read_table(spark, data_dir, "institutions"), "table_institution"
    ) == [("I",)]
