"""End-to-end tests for the CLI commands used in the weekly workflow."""

import json

import pytest

from gradmart import open_warehouse, summarize, tables
from gradmart.catalogue import JOBS
from gradmart.cli import main
from gradmart.sources.parquet import table_path
from tests.comparing import assert_rows_equal, assert_results_equal
from tests.warehouses import make_submission, write_table


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    descriptions = dict(
        line.split(maxsplit=1) for line in lines if line.startswith(" ")
    )
    assert (
        descriptions.keys()
        == JOBS.keys()
        >= {"load_week", "rollup_main", "drill_down", "live_answers"}
    )

    main(["jobs", "load_week"])
    assert "carried over" in capsys.readouterr().out


def test_run_accepts_job_arguments_as_json(dirty_folder, capsys):
    main(
        [
            "run",
            dirty_folder,
            "pay_bands",
            "--arguments",
            '{"bands": [["any pay", 0, null]]}',
        ]
    )
    assert "any pay" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no colour"):
        main(["run", dirty_folder, "pay_bands", "--arguments", '{"colour": "red"}'])


def test_request_enforces_principal_grants(spark, dirty_folder, tmp_path):
    request_path, grants_path, out_dir = (
        tmp_path / name for name in ("request.json", "grants.json", "out")
    )
    request_path.write_text(json.dumps({"measures": ["responses"]}))
    grants_path.write_text(json.dumps({"head": [["kode_prodi", "P01"]]}))
    main(
        [
            "request",
            dirty_folder,
            str(request_path),
            "--grants",
            str(grants_path),
            "--principal",
            "guest",
            "--out",
            str(out_dir),
        ]
    )
    assert_rows_equal(spark.read.parquet(str(out_dir)), [(0,)])
    with pytest.raises(SystemExit, match="go together"):
        main(["request", dirty_folder, str(request_path), "--grants", str(grants_path)])


def test_import_load_refresh_and_request(spark, dirty_folder, tmp_path, capsys):
    store_dir, rollups_dir, out_dir = (
        str(tmp_path / name) for name in ("store", "rollups", "out")
    )
    submissions_path = table_path(dirty_folder, tables.SUBMISSIONS)
    request_path = tmp_path / "request.json"
    request_path.write_text(
        json.dumps(
            {
                "measures": ["absorption_rate"],
                "dimensions": ["dim_waktu.minggu_snapshot"],
            }
        )
    )

    main(["import", dirty_folder, "--target", store_dir])
    main(
        [
            "load",
            store_dir,
            "--target",
            store_dir,
            "--submissions",
            submissions_path,
            "--date",
            "2026-03-02",
        ]
    )
    main(["refresh", store_dir, "--target", rollups_dir])
    assert capsys.readouterr().out.count("built") == 9
    main(
        [
            "request",
            store_dir,
            str(request_path),
            "--rollups",
            rollups_dir,
            "--out",
            out_dir,
        ]
    )

    result_df = spark.read.parquet(out_dir)
    assert result_df.where("minggu_snapshot = '2026-W10'").count() == 1
    assert_results_equal(
        result_df,
        summarize(
            open_warehouse(spark, store_dir), ["absorption_rate"], ["minggu_snapshot"]
        ),
    )


def test_publish_bucket_compare_and_query_rollup_as_principal(
    spark, folder_of, tmp_path
):
    source_dir = folder_of(
        {tables.PROGRAMMES: [{"id_prodi": 501}], tables.OUTCOMES: [{"prodi_sk": 1}, {}]}
    )
    serving_dir, bucketed_dir, rollups_dir, out_dir = (
        str(tmp_path / name) for name in ("serving", "bucketed", "rollups", "out")
    )
    main(["publish", source_dir, "--target", serving_dir])
    main(["bucket", source_dir, "--target", bucketed_dir, "--buckets", "2"])
    main(["compare", serving_dir, bucketed_dir, "--out", f"{out_dir}/differences"])
    assert spark.read.parquet(f"{out_dir}/differences").isEmpty()

    (grants_path := tmp_path / "grants.json").write_text(
        json.dumps({"head": [["id_prodi", 501]]})
    )
    main(["run", bucketed_dir, "rollup_pay", "--target", rollups_dir])
    query_args = [
        "--grants",
        str(grants_path),
        "--principal",
        "head",
        "--measures",
        "responses",
    ]
    main(
        [
            "answer",
            source_dir,
            "rollup_pay",
            "--rollups",
            rollups_dir,
            *query_args,
            "--out",
            f"{out_dir}/answer",
        ]
    )
    assert_rows_equal(spark.read.parquet(f"{out_dir}/answer"), [(1,)])


def test_run_and_follow(spark, dirty_folder, tmp_path, capsys):
    main(["run", dirty_folder, "pay_bands"])
    assert "implausible" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no --target"):
        main(["run", dirty_folder, "pay_bands", "--target", str(tmp_path)])

    input_dir, views_dir, out_dir = (
        tmp_path / name for name in ("inbox", "views", "out")
    )
    input_dir.mkdir()
    write_table(
        input_dir / "first.parquet",
        tables.SUBMISSIONS,
        [make_submission(1, 7, id_prodi=501, f8={"kode": "4"})],
    )
    path_args = [
        "--arrivals",
        str(input_dir),
        "--target",
        str(views_dir),
        "--out",
        str(out_dir),
    ]
    main(["follow", dirty_folder, "live_absorption", *path_args])
    assert_rows_equal(spark.read.parquet(str(out_dir)), [(501, 1, 1, 1.0, None)])
