import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tarnhouse.errors import DuplicateKeyError
from tarnhouse.tables.batch import Batch
from tests.support import count_shuffled_values

SCHEMA = "kind string, name string"


def test_uniqueness_check_does_not_shuffle_distinct_string_keys(frame, monkeypatch):
    df = frame(SCHEMA, ("a", "x"), ("a", "y"))
    shuffled_columns = set()
    original_first = type(df).first

    def spy_first(stats_df):
        shuffled_columns.update(count_shuffled_values(stats_df))
        return original_first(stats_df)

    monkeypatch.setattr(type(df), "first", spy_first)
    Batch(df, ["kind", "name"]).require_unique("t")
    assert shuffled_columns and not shuffled_columns & {"kind", "name"}


def test_hash_collisions_are_not_treated_as_duplicate_keys(frame, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: lit("the same for all"))
    rows = [("a", None), (None, "a"), ("b", "c")]
    batch = Batch(frame(SCHEMA, *rows), ["kind", "name"])
    batch.require_unique("t")
    assert batch.size == 3
    with pytest.raises(DuplicateKeyError, match="for t: 2, such as"):
        Batch(frame(SCHEMA, *rows, *rows[:2]), ["kind", "name"]).require_unique("t")
