import hashlib

import pandas as pd
from pyspark.sql.functions import array, col, expr

from tarnhouse.functions import custom, phones, text
from tarnhouse.functions.hashing import hash_key
from tarnhouse.functions.logic import case_when, label
from tests.support import evaluate


def test_clean_cell_normalizes_whitespace_and_null_placeholders(spark):
    cells = [
        " a \t\n b ",
        "Not  Provided",
        "N/A",
        " - ",
        "\\N",
        "null",
        "NULL",
        "\u00a0",
        None,
    ]
    assert evaluate(spark, text.clean_cell("x"), cells) == [
        "a b",
        None,
        None,
        None,
        None,
        None,
        "NULL",
        "\u00a0",
        None,
    ]


def test_tidy_trims_only_spaces(spark):
    assert evaluate(spark, text.tidy("x"), [" a\t ", "  ", " null ", "Null"]) == [
        "a\t",
        None,
        None,
        "Null",
    ]


def test_title_case_matches_python(spark):
    names = [
        "o'neil-smith",
        "3m COMPANY",
        "ÉCOLE élan",
        "ΟΔΟΣ ΟΣ",
        "a1b 東京x",
        "",
        "x" * 50_000 + " y",
    ]
    assert evaluate(spark, text.title_case("x"), [*names, None]) == [
        *map(str.title, names),
        None,
    ]


def test_get_path_level(spark):
    assert evaluate(
        spark, text.get_path_level("x", 2), ["A > B > C", "A >  > C", "A", None]
    ) == ["B", None, None, None]


def test_classify_prefers_overrides_then_first_matching_pattern(spark):
    category = text.classify(
        "x",
        {"SAMPLE RETURN": "both", "RETURN|RMA": "return"},
        {"RMA 7": "special"},
        "other",
    )
    inputs = ["SAMPLE RETURN", "RMA 1", "RMA 7", "SALE", None]
    assert evaluate(spark, category, inputs) == [
        "both",
        "return",
        "special",
        "other",
        "other",
    ]


def test_label_and_case_when_fall_back_to_default(spark):
    assert evaluate(
        spark, label("x", {"a": "A", "b": None}, col("x")), ["a", "b", "c"]
    ) == ["A", None, "c"]
    assert evaluate(spark, case_when([], "none"), ["a"]) == ["none"]


def test_hash_key_returns_default_when_any_column_is_null(spark):
    actual = evaluate(
        spark,
        hash_key("id", "source"),
        [(7, "ÉRP"), (None, "ÉRP")],
        "id int, source string",
    )
    assert actual == [hashlib.sha256("7||ÉRP".encode()).hexdigest(), "0"]


# All phone numbers below are synthetic test data.
def test_normalizes_dialled_and_entered_numbers(spark):
    numbers = [
        "00 1-555-0100",
        "+0015550100",
        "(555) 0100 ext. 12",
        "0001234",
        "anonymous",
    ]
    assert evaluate(spark, phones.normalize_dialled_number("x"), numbers) == [
        "15550100",
        "0015550100",
        "555010012",
        None,
        None,
    ]
    assert evaluate(spark, phones.normalize_entered_number("x"), numbers) == [
        "15550100",
        "15550100",
        "5550100",
        None,
        None,
    ]


def test_normalize_contact_number_applies_country_rules(spark):
    contacts = [
        ("555 0100", "United States"),
        ("555 0100", None),
        ("11 0000 0100", "Brazil"),
        ("5" * 15, "Brazil"),
    ]
    landline, mobile = (
        evaluate(
            spark,
            phones.normalize_contact_number("x", "country", is_mobile),
            contacts,
            "x string, country string",
        )
        for is_mobile in (False, True)
    )
    assert landline == [None, "5550100", "551100000100", "5" * 12]
    assert mobile == [None, "5550100", "1100000100", "5" * 13]


def test_scalar_pandas_and_sql_udfs_return_same_results(spark):
    def get_word_lengths(words: pd.Series) -> pd.Series:
        return words.astype("string").str.len()

    scalar_udf = custom.make_scalar_udf(
        lambda word: None if word is None else len(word), "int"
    )
    vectorized_udf = custom.make_pandas_udf(get_word_lengths, "int")
    custom.register_sql_udf(spark, "word_length", vectorized_udf)
    udf_results = array(scalar_udf("x"), vectorized_udf("x"), expr("word_length(x)"))
    assert evaluate(spark, udf_results, ["𝄞é", "", None]) == [
        [2] * 3,
        [0] * 3,
        [None] * 3,
    ]
