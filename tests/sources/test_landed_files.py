"""Tests for parsing landing files. The malformed files are synthetic."""

import csv
import io
import os
import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from tarnhouse.sources import delimited, documents, landing
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.inputs import LANDING_SPREAD_CONF, Inputs
from tests.support import (
    assert_rows,
    get_final_plan,
    make_landing_files,
    to_sorted_rows,
    write_raw,
)


@pytest.fixture
def files(frame):
    schema = "file_path string, feed string, file_name string, arrived_at timestamp_ntz, content string"
    return lambda *contents: frame(
        schema,
        *(tuple(file.values()) for file in make_landing_files("feed", *contents)),
    )


@pytest.mark.parametrize("separator", [",", "|", "\t"])
def test_both_csv_parsers_round_trip_csv_writer_output(files, separator):
    rng = random.Random(5)
    cells = [
        "".join(rng.choices('ab ,|\t"\n\\é#', k=rng.randrange(6))) or None
        for _ in range(600)
    ]
    records = [(str(i), *cells[2 * i : 2 * i + 2]) for i in range(300)]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows([("n", "a", "b"), *records])
    files_df = files(buffer.getvalue())
    dialect = delimited.Dialect(separator)
    assert_rows(
        delimited.parse_with_columns(files_df, "nab", dialect).select(*"nab"), records
    )
    assert_rows(
        delimited.parse_with_headers(files_df, dialect).select(
            *map(delimited.cell_under, "nab")
        ),
        records,
    )


def test_long_cells_are_not_truncated(files):
    cell = 'say "hi"\n' * 30_000
    files_df = files('a,b\n"' + cell.replace('"', '""') + '",end')
    assert_rows(
        delimited.parse_with_columns(files_df, "ab").select(*"ab"), [(cell, "end")]
    )
    assert_rows(
        delimited.parse_with_headers(files_df).select("cells"), [([cell, "end"],)]
    )


def test_each_file_is_parsed_with_its_own_header(files):
    files_df = files('a,b\n1,"x\\"y"', "c,a\n3,4", "only,header", "")
    dialect = delimited.Dialect(escape="\\")
    df = delimited.parse_with_headers(files_df, dialect).select(
        delimited.cell_under("a"), delimited.cell_under("b", "c")
    )
    assert_rows(df, [("1", 'x"y'), ("4", "3")])
    assert delimited.get_header_columns(files_df, dialect) == [
        "a",
        "c",
        "only",
        "b",
        "header",
    ]


def test_header_is_detected_among_data_rows(files):
    df = delimited.parse_with_headers(
        files("1,x\nID,v\n1,x\nID,v", "2,no header"), first_heading="ID"
    )
    assert_rows(df.select(delimited.cell_under("v")), [("x",), ("x",)])


def test_fixed_widths_are_measured_in_characters(files):
    df = delimited.parse_fixed_width(
        files("𝄞é  7surplus\r\n\n a\n"), {"code": 2, "n": 3}
    )
    assert_rows(df.select("code", "n"), [("𝄞é", "7"), ("a", None)])


def test_json_lines_skips_invalid_objects_and_nulls_mismatched_fields(files):
    lines = [
        '{"id": 1, "n": 12345678901234.56}',
        '{"id": "x", "n": 2}',
        '{"ID": 3}',
        '{"id": 4} x',
        '{"id": 5',
        "[6]",
    ]
    df = documents.read_json_lines(
        files("\n".join(lines)), "id int, n decimal(16,2)"
    ).select("position", "id", "n")
    assert_rows(
        df,
        [(0, 1, Decimal("12345678901234.56")), (1, None, Decimal(2)), (2, None, None)],
    )


def test_json_allows_duplicate_keys_but_rejects_invalid_syntax(files):
    malformed = [
        "{'id': 3}",
        '{"id": 4, "n": NaN}',
        '{"id": 5,}',
        '{"id": 6, "in": {"n": 1 x}}',
        '{"in": {"n": 01}}',
    ]
    files_df = files('{"id": 1, "id": 2}', *malformed)
    assert_rows(
        documents.read_json_documents(files_df, "id int, `in` struct<n int>").select(
            "id"
        ),
        [(2,)],
    )


def test_type_mismatch_nulls_only_that_field_even_with_duplicate_keys(files):
    items_json = '"items":[{"id":"c"},{"id":"d","sizes":"XL"},{"sizes":{"a":[1]},"id":"e"},{"id":"f","sizes":["S"]}]'
    files_df = files(f"{{{items_json}}}", f'{{"x":1,"x":2,{items_json}}}')
    items_df = documents.read_json_documents(
        files_df, "items array<struct<id string, sizes array<string>>>"
    )
    assert_rows(
        items_df.selectExpr("inline(items)"),
        [("c", None), ("d", None), ("e", None), ("f", ["S"])] * 2,
    )
    assert documents.find_malformed_json(files_df).isEmpty()


def test_malformed_json_documents_are_reported(files):
    files_df = files('{\n "id": 1\n}', '{\n "id": 2', "")
    assert_rows(documents.read_json_documents(files_df, "id int").select("id"), [(1,)])
    assert_rows(
        documents.find_malformed_json(files_df).select("file_name"),
        [("feed_1",), ("feed_2",)],
    )


def test_malformed_xml_is_rejected(files):
    valid = '<all><item id="1"><name>A &amp; B</name></item><item/></all>'
    malformed = [
        valid[:-6],
        valid.replace("&amp;", "&"),
        valid.replace("</name>", "</nam>"),
        valid + "<all/>",
        "",
    ]
    files_df = files(f'<?xml version="1.0"?>\n{valid}<!-- end -->\n', *malformed)
    elements_df = documents.extract_xml_elements(files_df, "item")
    df = documents.parse_xml_elements(elements_df, "item", "_id string, name string")
    assert_rows(df.select("_id", "name"), [("1", "A & B"), (None, None)])
    assert elements_df.filter("error IS NOT NULL").count() == len(malformed)


def test_well_formed_xml_edge_cases_are_parsed(files):
    files_df = files(
        "<all><!-- </all> --><item><name>comment</name></item></all>",
        "<all><item><name><![CDATA[</all>]]></name></item></all>",
        '<all xmlns="urn:made-up"><all><item><name>nested</name></item></all></all>',
        '<!DOCTYPE all [<!ENTITY own "declared">]><all><item><name>&own;</name></item></all>',
    )
    df = documents.parse_xml_elements(
        documents.extract_xml_elements(files_df, "item"), "item", "name string"
    )
    assert_rows(
        df.select("name"), [("comment",), ("</all>",), ("nested",), ("declared",)]
    )


def test_deduplication_keeps_last_record_of_latest_file(files):
    df = delimited.parse_with_columns(
        files("k,a\nk,b\nj,c\nj,d", "k,e"), ["key", "value"], header=False
    )
    assert_rows(
        landing.deduplicate_by_arrival(df, "key").select("key", "value"),
        [("k", "e"), ("j", "d")],
    )


@pytest.mark.usefixtures("far_from_utc")
def test_individual_files_are_read_like_bundled_files(spark, tmp_path):
    path = tmp_path / "landing_files/notes/20240601/a.txt"
    path.parent.mkdir(parents=True)
    path.write_text("é\n", encoding="utf-8-sig")
    os.utime(path, (0, 86_400.5))
    expected = (
        "notes/20240601/a.txt",
        "notes",
        "a.txt",
        datetime(1970, 1, 2, 0, 0, 0, 500_000),
        "é\n",
    )
    assert_rows(Inputs(spark, str(tmp_path)).landing("notes"), [expected])


def test_bundled_files_can_be_rebalanced_before_parsing(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.set(LANDING_SPREAD_CONF, "true")
    contents = [random.Random(seed).randbytes(50_000).hex() for seed in range(50)]
    df = Inputs(
        spark,
        write_raw(tmp_path, "landing_files", make_landing_files("feed", *contents)),
    ).landing("feed")
    assert "REBALANCE" in get_final_plan(df)
    assert (
        len(
            set(
                to_sorted_rows(df.selectExpr("spark_partition_id()", "length(content)"))
            )
        )
        > 1
    )


def test_control_sheet_uses_first_active_row(frame):
    schema = "row_no int, table_id string, key_value string, cvalue string, active_flg boolean"
    valid_from = date(2024, 1, 1)
    valid_to = date(2024, 1, 31)
    sheet = ControlSheet(
        frame(
            f"{schema}, valid_from date, valid_to date",
            (1, "REGIONS", "a", "inactive", False, None, None),
            (2, "REGIONS", "a", "top", True, None, None),
            (3, "REGIONS", "a", "below", True, None, None),
            (4, "REGIONS", "b", None, True, None, None),
            (5, "REGIONS", "b", "below a blank", True, None, None),
            (6, "CONTROLS", "MODE", "undated", True, None, valid_to),
            (7, "CONTROLS", "MODE", "january", True, valid_from, valid_to),
        )
    )
    labeled_df = sheet.with_labels(
        frame("k string", ("a",), ("b",), ("c",)), "k", region="REGIONS"
    )
    assert_rows(labeled_df, [("a", "top"), ("b", None), ("c", None)])
    modes_df = labeled_df.select(
        sheet.setting("MODE", valid_to), sheet.setting("MODE", date(2024, 2, 1))
    )
    assert tuple(modes_df.first()) == ("january", None)
