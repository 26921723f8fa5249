"""Assign short surrogate keys from an append-only mapping table, and repair foreign keys in fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lower

from tarnhouse.functions.hashing import UNKNOWN_KEY, hash_key
from tarnhouse.operators.columns import Names, parse_column_names
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.operators.keys import lookup_foreign_key
from tarnhouse.operators.ordering import number_rows
from tarnhouse.operators.schemas import create_local_df
from tarnhouse.operators.staging import stage
from tarnhouse.tables.table import Table, make_metrics_audit
from tarnhouse.tables.warehouse import Warehouse

SCHEMA = "key_hash string, id bigint, source string, map_key string, nk string"
# Every key map is seeded with this entry for the unknown member.
SEED_ROW = (UNKNOWN_KEY, 0, "default", UNKNOWN_KEY, UNKNOWN_KEY)


class KeyMap:
    """Maps the hash of a natural key and its source to a permanent surrogate key such as ``erp1-42``."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.table = warehouse.table(name, partition_by="source", gather=False)
        if not self.table.exists():
            self.table.append(create_local_df(warehouse.spark, [SEED_ROW], SCHEMA))

    def extend(
        self, rows: DataFrame, natural_key: Names, source: str, **metrics: object
    ) -> None:
        """Assign the next sequential ids per source to unmapped keys, in hash order.

        New entries are committed in a single version along with ``metrics``, so a rerun never reuses an id.
        """
        key_columns = [*parse_column_names(natural_key), source]
        existing_df = self.table.read()
        incoming_df = (
            drop_null_rows(rows.select(*key_columns), key_columns)
            .distinct()
            .select(
                hash_key(*key_columns).alias("key_hash"),
                lower(source).alias("source"),
                concat_ws(
                    "|", *(col(column).cast("string") for column in key_columns)
                ).alias("nk"),
            )
        )
        new_keys_df = number_rows(
            lookup(incoming_df, existing_df, "key_hash", "anti"),
            "place",
            ["key_hash"],
            within="source",
        )
        max_ids_df = stage(
            existing_df.groupBy("source").agg(F.max("id").alias("last_id"))
        )
        new_id = coalesce("last_id", lit(0)) + col("place")
        map_key = concat_ws("-", "source", new_id.cast("string"))
        new_entries_df = lookup(new_keys_df, max_ids_df, "source").withColumns(
            {"id": new_id, "map_key": map_key}
        )
        self.table.append(
            new_entries_df.select(*existing_df.columns), make_metrics_audit(**metrics)
        )

    def attach(
        self, rows: DataFrame, natural_key: Names, source: str, surrogate_key: str
    ) -> DataFrame:
        """Add the surrogate key column; unmapped rows get the unknown key."""
        hashed_df = rows.withColumn(
            "_hash", hash_key(*parse_column_names(natural_key), source)
        )
        mapping_df = self.table.read().select(
            col("key_hash").alias("_hash"), col("map_key").alias(surrogate_key)
        )
        return lookup_foreign_key(hashed_df, mapping_df, "_hash", surrogate_key).drop(
            "_hash"
        )


def repair_unknown_keys(
    fact_table: Table,
    merge_keys: Names,
    dimension: DataFrame,
    join_keys: Names,
    foreign_key: str,
    **extra_columns: object,
) -> None:
    """Retry the dimension lookup for facts that reference the unknown member, and update those that now match.

    ``extra_columns`` maps additional column names to literal values to set on the repaired rows.
    """
    unresolved_df = fact_table.read().filter(col(foreign_key) == UNKNOWN_KEY)
    resolved_df = lookup_foreign_key(
        unresolved_df, dimension, join_keys, foreign_key
    ).filter(col(foreign_key) != UNKNOWN_KEY)
    fact_table.upsert(
        resolved_df.withColumns(
            {name: lit(value) for name, value in extra_columns.items()}
        ),
        merge_keys,
    )


def rekey(
    fact_table: Table, dimension: DataFrame, join_keys: Names, foreign_key: str
) -> None:
    """Recompute a foreign key for every fact row, e.g. after the dimension's key scheme changes."""
    base_version = fact_table.current()
    facts = fact_table.read(base_version.number)
    fact_table.overwrite(
        lookup_foreign_key(facts, dimension, join_keys, foreign_key).select(
            *facts.columns
        ),
        operation="rekey",
        base=base_version,
    )
