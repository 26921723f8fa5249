from datetime import date
from pathlib import Path

import pytest

from tarnhouse.cli import build_parser, main
from tarnhouse.operators.stamps import DELETED, MONTH
from tarnhouse.plans.catalog import discover_jobs
from tests.support import assert_rows, data_folder

pytestmark = pytest.mark.usefixtures("spark")


def test_help_and_documentation_list_every_job():
    for text in (
        build_parser().format_help(),
        (Path(__file__).parents[1] / "docs/jobs.md").read_text(),
    ):
        assert [name for name in discover_jobs() if name not in text] == []


def test_options_are_parsed_using_job_parameter_types():
    options = ["--run-date", "2024-01-31", "--rules", "free=amount = 0", "--fail"]
    parsed = build_parser().parse_args(["business_rule_checks", "raw", *options])
    assert (parsed.run_date, parsed.rules, parsed.fail) == (
        date(2024, 1, 31),
        {"free": "amount = 0"},
        True,
    )
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["business_rule_checks", "raw", "--run-date", "today"]
        )


def test_repeated_conf_options_are_merged():
    parsed = build_parser().parse_args(
        ["--conf", "a=1", "--conf", "b=x=y", "list_tables", "warehouse"]
    )
    assert parsed.conf == {"a": "1", "b": "x=y"}


def test_job_writes_tables_and_prints_and_saves_result(
    spark, warehouse, tmp_path, capsys
):
    raw_dir = str(data_folder("sf0.001"))
    result_dir = str(tmp_path / "saved")
    assert (
        main(
            [
                "lakehouse_daily_run",
                raw_dir,
                "--output-dir",
                warehouse.root,
                "--save-to",
                result_dir,
            ]
        )
        == 0
    )
    assert "gold_monthly_sales" in capsys.readouterr().out
    built_tables = {row.table_name for row in spark.read.parquet(result_dir).collect()}
    assert built_tables | {"run_log"} == set(warehouse.table_names())


def test_result_can_be_saved_as_catalog_table(spark):
    assert (
        main(
            [
                "top_traffic_sources",
                str(data_folder("sf0.001")),
                "--count",
                "2",
                "--save-table",
                "best",
            ]
        )
        == 0
    )
    assert_rows(spark.sql("SELECT place FROM best"), [(1,), (2,)])


def test_failed_checks_are_stored_and_set_the_exit_code(warehouse):
    assert (
        main(
            [
                "business_rule_checks",
                str(data_folder("sf0.001")),
                "--output-dir",
                warehouse.root,
                "--fail",
            ]
        )
        == 1
    )
    assert (
        not warehouse.table("quality_order_rules").read().filter("NOT passed").isEmpty()
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["table_history", "{folder}", "nothing"], "There is no table"),
        (["twelve_month_sales", "{folder}"], "Path does not exist"),
        (["load_files", "parts.csv", "{folder}", "parts"], "need keys"),
        (["query", "{folder}", "SELEC 1"], "Syntax error"),
    ],
)
def test_user_errors_are_reported_without_a_traceback(
    tmp_path, caplog, arguments, complaint
):
    assert main([argument.format(folder=tmp_path) for argument in arguments]) == 2
    assert complaint in caplog.text


def test_table_lifecycle_from_initial_load_to_archive(warehouse, tmp_path, capsys):
    def write_csv(name: str, *lines: str) -> str:
        (tmp_path / name).write_text("\n".join(lines))
        return str(tmp_path / name)

    def run_cli(*args: str) -> str:
        capsys.readouterr()
        assert main(args) == 0
        return capsys.readouterr().out.replace(" ", "")

    target = [warehouse.root, "parts"]
    format_args = ["--file-format", "csv", "--options", "sep=;"]
    load_args = [
        *target,
        *format_args,
        "--keys",
        "PartNo",
        "--incremental",
        "--month-of",
        "Made",
    ]
    run_cli(
        "load_files",
        write_csv(
            "a.csv", "Part No.;Name;Made", "1; nut ;2024-01-05", "2;bolt;2024-02-05"
        ),
        *load_args
    )
    run_cli(
        "load_files",
        write_csv("b.csv", "Part No.;Name;Made", *["2;screw;2024-01-09"] * 2),
        *load_args
    )
    assert (
        main(
            [
                "delete_missing_keys",
                write_csv("none.csv", "Part No."),
                *target,
                *format_args,
            ]
        )
        == 1
    )
    assert "softdelete" in run_cli(
        "delete_missing_keys",
        write_csv("keys.csv", "Part No.", "2"),
        *target,
        *format_args
    )
    parts_df = warehouse.table("parts").read().select("PartNo", "Name", DELETED, MONTH)
    assert_rows(
        parts_df,
        [(1, "nut", True, date(2024, 1, 1)), (2, "screw", False, date(2024, 1, 1))],
    )

    assert "|deleted_share|50|true|" in run_cli("check_table", *target, "PartNo")
    assert "|parts|1|[]|" in run_cli(
        "compact_tables", warehouse.root, "--tables", "parts"
    )
    assert "|2024-06-01|2|" in run_cli("archive_table", *target, "2024-06-12", "PartNo")
    assert "|parts|6|_month|3|compact|" in run_cli("list_tables", warehouse.root)
    assert run_cli("table_history", *target).count("upsert") == 2
    assert "|screw|" in run_cli(
        "query", warehouse.root, "SELECT Name FROM parts WHERE NOT _deleted"
    )
