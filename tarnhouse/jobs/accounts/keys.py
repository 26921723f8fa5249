"""Assign stable surrogate keys to accounts and repair order foreign keys for late-arriving accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tarnhouse.functions.hashing import UNKNOWN_KEY, hash_key
from tarnhouse.jobs import job
from tarnhouse.jobs.accounts.conform import read_accounts_with_id
from tarnhouse.operators.keys import lookup_foreign_key
from tarnhouse.plans.deliveries import deliveries
from tarnhouse.sources.inputs import ACCOUNT_KEY, Inputs
from tarnhouse.tables.key_map import KeyMap, rekey, repair_unknown_keys
from tarnhouse.tables.warehouse import Warehouse

FULL_LOAD_EXTRACT = 1


@job
def account_key_map(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each account a surrogate key like ``erp1-42`` that stays stable even if the source deletes it."""
    accounts = read_accounts_with_id(Inputs(spark, input_dir))
    key_map = KeyMap(Warehouse(spark, output_dir), "account_key_map")
    for batch in deliveries(accounts, "extract_no", new_to=key_map.table):
        key_map.extend(
            accounts.filter(batch.rows), "account_id", "source_system", **batch.notes
        )
    return key_map.table.read()


def build_account_keys(extracts: DataFrame) -> DataFrame:
    """Return the distinct accounts in ``extracts`` with their hashed ``account_key``."""
    return (
        extracts.select(*ACCOUNT_KEY)
        .distinct()
        .withColumn("account_key", hash_key("account_id", "source_system"))
    )


@job
def late_account_key_repair(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    full_rekey: bool = False,
) -> DataFrame:
    """Look up each order line's account key in the first extract, then repair keys for late-arriving accounts.

    The table is partitioned by ``outcome`` (``keyed``, ``repaired`` or ``unknown``), so a repair reads
    and rewrites only unresolved lines. ``full_rekey`` repeats the lookup for every line at the end.
    """
    inputs = Inputs(spark, input_dir)
    extracts = read_accounts_with_id(inputs)
    initial_accounts = build_account_keys(
        extracts.filter(col("extract_no") == FULL_LOAD_EXTRACT)
    )
    lines = lookup_foreign_key(
        inputs.order_lines.select("line_id", *ACCOUNT_KEY),
        initial_accounts,
        ACCOUNT_KEY,
        "account_key",
    )
    outcome = when(col("account_key") == UNKNOWN_KEY, "unknown").otherwise("keyed")
    table = Warehouse(spark, output_dir).table(
        "silver_order_line_accounts", partition_by="outcome", gather=False
    )
    table.overwrite(lines.withColumn("outcome", outcome))
    repair_unknown_keys(
        table,
        "line_id",
        build_account_keys(extracts),
        ACCOUNT_KEY,
        "account_key",
        outcome="repaired",
    )
    if full_rekey:
        rekey(table, build_account_keys(extracts), ACCOUNT_KEY, "account_key")
    return table.read().select("line_id", "account_key", "outcome")
