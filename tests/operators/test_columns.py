"""Tests for column naming, data cleaning, audit columns and surrogate keys."""

from datetime import date, datetime

from pyspark.sql.functions import lit

from tarnhouse.functions.hashing import hash_key
from tarnhouse.operators import cleaning, columns, stamps
from tarnhouse.operators.keys import EntityKeys, lookup_foreign_key
from tests.support import assert_rows


def test_column_name_normalization_and_parsing():
    assert columns.safe_name("Address (Street) №1") == "AddressStreet1"
    assert columns.to_snake_case("salesRepId__c") == "sales_rep_id"
    assert columns.upper_snake_case("address1City") == "ADDRESS1_CITY"
    assert (
        columns.parse_column_names("a, b")
        == columns.parse_column_names(iter("ab"))
        == ["a", "b"]
    )


def test_rename_columns_skips_internal_columns(frame):
    assert columns.rename_columns(frame("`a.b` int, _x int"), str.upper).columns == [
        "A.B",
        "_x",
    ]


def test_reorder_columns_puts_keys_first_then_internal_columns(frame):
    df = frame("z int, _source int, own_key int, a int, _deleted int, other_key int")
    assert columns.reorder_columns(df).columns == [
        "own_key",
        "other_key",
        "_deleted",
        "_source",
        "z",
        "a",
    ]
    assert columns.drop_internal(df).columns == ["z", "own_key", "a", "other_key"]


def test_case_insensitive_duplicate_columns_are_dropped_or_merged(frame):
    df = frame("a int, b int, c int", (None, 1, 2)).toDF("Size", "other", "size")
    assert columns.drop_duplicate_columns(df).first().asDict() == {
        "Size": None,
        "other": 1,
    }
    assert columns.merge_case_variants(df).first().asDict() == {"Size": 2, "other": 1}


def test_union_by_name_aligns_columns_and_keeps_duplicates(frame):
    union_df = columns.union_by_name(
        [
            frame("a int, b int", (1, 2)),
            frame("b int, a int", (2, 1)),
            frame("c int", (3,)),
        ]
    )
    assert_rows(union_df, [(1, 2, None), (1, 2, None), (None, None, 3)])


def test_transform_if_applies_only_when_condition_is_true(frame):
    df = frame("a int, _b int")
    assert df.transform(columns.transform_if, False, columns.drop_internal) is df
    assert df.transform(columns.transform_if, True, columns.drop_internal).columns == [
        "a"
    ]


def test_clean_values_applies_rules_by_data_type(frame):
    schema = "`odd.name` string, code string, day date, time timestamp_ntz, n int"
    df = frame(
        schema, (" null ", " x ", date(1899, 12, 31), datetime(1900, 1, 1), 1)
    ).withColumn("void", lit(None))
    cleaned_df = cleaning.clean_values(df, but="code")
    assert_rows(cleaned_df, [(None, " x ", None, datetime(1900, 1, 1), 1, None)])
    assert dict(cleaned_df.dtypes)["void"] == "string"


def test_trims_spaces_and_nullifies_nans(frame):
    df = frame("text string, x double", (" a\t ", float("nan")), ("  ", 1.0))
    assert_rows(
        cleaning.trim_text(cleaning.nullify_nans(df)), [("a\t", None), ("", 1.0)]
    )


def test_fill_nulls_preserves_column_types(frame):
    df = frame("day date, n int, flag boolean, text string", (None, None, None, ""))
    filled_df = cleaning.fill_nulls(
        df, {"day": date(1900, 1, 1), "n": "0", "flag": False, "text": "Unknown"}
    )
    assert filled_df.dtypes == df.dtypes
    assert_rows(filled_df, [(date(1900, 1, 1), 0, False, "")])


def test_masks_columns_and_maps_values(frame):
    df = frame("secret int, code string", (1, "a"), (None, "b"), (3, "c"))
    mapped_df = cleaning.map_values(
        cleaning.mask_columns(df, "secret"), {"code": {"a": "b", "b": None}}
    )
    assert_rows(mapped_df, [("***", "b"), ("***", None), ("***", "c")])


def test_standardise_codes_applies_mappings_per_source(frame):
    df = frame("source int, code string", (1, "US"), (2, "US"), (1, "DE"), (1, None))
    codes_df = frame(
        "source int, code string, standard string",
        (1, "US", "USA"),
        (1, "DE", None),
        (1, None, "never"),
    )
    standardised_df = cleaning.standardise_codes(df, "code", codes_df, "source")
    assert_rows(standardised_df, [(1, "USA"), (2, "US"), (1, "DE"), (1, None)])


def test_unknown_member_matches_schema_and_is_excluded_from_active_rows(frame):
    df = stamps.add_audit_columns(
        frame("a_key string, name string, day date, n int", ("k", "x", None, 1)),
        "day",
        source="S",
    )
    dim_df = stamps.with_unknown_member(df)
    assert dim_df.dtypes == df.dtypes
    unknown_member = (
        "0",
        "Unknown",
        date(1900, 1, 1),
        None,
        False,
        "DEFAULT",
        date(1900, 1, 1),
    )
    assert_rows(
        dim_df.drop(stamps.LOADED_AT),
        [("k", "x", None, 1, False, "S", date(1900, 1, 1)), unknown_member],
    )
    assert_rows(stamps.filter_active_rows(dim_df, "a_key").select("a_key"), [("k",)])


def test_entity_keys_drop_null_ids_and_map_null_references_to_unknown_member(frame):
    df = frame(
        "id int, parent int, _source string",
        (1, None, "S"),
        (2, 1, "S"),
        (None, 1, "S"),
    )
    keyed_df = EntityKeys("own_key", "id", {"parent_key": "parent"}).attach(df)
    rows_by_id = {
        row.id: row
        for row in keyed_df.withColumn("expected", hash_key("id", lit("S"))).collect()
    }
    assert {
        row_id: row.own_key == row.expected for row_id, row in rows_by_id.items()
    } == {1: True, 2: True}
    assert (rows_by_id[1].parent_key, rows_by_id[2].parent_key) == (
        "0",
        rows_by_id[1].own_key,
    )


def test_lookup_foreign_key_replaces_stale_keys(frame):
    fact_df = frame("id int, a_key string", (1, "stale"), (2, "stale"), (None, None))
    dim_df = frame("id int, a_key string", (1, "fresh"), (None, "never"))
    assert_rows(
        lookup_foreign_key(fact_df, dim_df, "id", "a_key"),
        [(1, "fresh"), (2, "0"), (None, "0")],
    )
