"""Sales territory assignment for end-user sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring, trim

from tarnhouse.functions.logic import case_when
from tarnhouse.jobs import job
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.operators.reshape import split_to_rows
from tarnhouse.sources.control import ControlSheet, first_in_sheet_order
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

# Territory columns for the second and third sales organisations, whose rules are in the organisation master.
OTHER_ORGANISATIONS = {2: "second_territory", 3: "third_territory"}
# Rule types for those organisations in order of precedence, each with its join keys.
MASTER_RULES = (
    ("CUSTOMER", ("distributor",)),
    ("PRODUCT", ("item_code",)),
    ("ZIP", ("postal_area", "vertical")),
    ("ZIP", ("postal_area",)),
)
# The first organisation's rules in order of precedence, mapped to their candidate territory columns.
RULES = {
    "override": "override_territory",
    "zip": "zip_territory",
    "default": "default_territory",
}


def build_territory_coverage(control: ControlSheet) -> DataFrame:
    """Map each postal area and vertical to the lowest territory code that covers both."""
    territory = col("key_value").alias("territory")
    areas = control.entries("TERRITORY_ZIP").select(
        territory, col("cvalue").alias("postal_area")
    )
    verticals = control.entries("TERRITORY_VERTICALS").select(
        territory, col("cvalue").alias("vertical")
    )
    coverage = lookup(
        areas.dropna().distinct(),
        split_to_rows(verticals, "vertical").distinct(),
        "territory",
        "inner",
    )
    return coverage.groupBy("postal_area", "vertical").agg(
        F.min("territory").alias(RULES["zip"])
    )


def with_candidate_territories(
    claims: DataFrame, coverage: DataFrame, control: ControlSheet
) -> DataFrame:
    """Add one candidate territory column per assignment rule."""

    def build_territory_lookup(table_id: str, key: str, output_col: str) -> DataFrame:
        return (
            control.entries(table_id)
            .groupBy(col("key_value").alias(key))
            .agg(F.min("cvalue").alias(output_col))
        )

    df = claims.withColumn("postal_area", substring(trim("postal_code"), 1, 3))
    df = lookup(df, coverage, "postal_area, vertical")
    df = lookup(
        df,
        build_territory_lookup("TERRITORY_OVERRIDE", "end_user_id", RULES["override"]),
        "end_user_id",
    )
    return lookup(
        df,
        build_territory_lookup("TERRITORY_DEFAULT", "vertical", RULES["default"]),
        "vertical",
    )


def with_other_org_territories(sales: DataFrame, org_master: DataFrame) -> DataFrame:
    """Add each additional organisation's territory from its first matching rule, or null if none matches.

    A ZIP rule without a vertical matches any vertical. If rules conflict, the first listed takes precedence.
    """
    rules = drop_null_rows(
        org_master.filter(col("row_kind") == "TERRITORY"), "territory"
    )
    assigned = sales.withColumns(
        dict.fromkeys(OTHER_ORGANISATIONS.values(), lit(None).cast("string"))
    )
    org = col("organisation")
    agg_exprs = {
        f"_{name}": first_in_sheet_order("territory", org == org_id)
        for org_id, name in OTHER_ORGANISATIONS.items()
    }
    for kind, join_keys in MASTER_RULES:
        applicable_rules = rules.filter(col("rule_kind") == kind).withColumnRenamed(
            "match_value", join_keys[0]
        )
        if kind == "ZIP" and "vertical" not in join_keys:
            applicable_rules = applicable_rules.filter(col("vertical").isNull())
        candidates = applicable_rules.groupBy(*join_keys).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        coalesced_cols = {
            name: coalesce(name, f"_{name}") for name in OTHER_ORGANISATIONS.values()
        }
        assigned = (
            lookup(assigned, candidates, join_keys)
            .withColumns(coalesced_cols)
            .drop(*agg_exprs)
        )
    return assigned


@job
def pos_territory_assignment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each claim a territory by end user, falling back to postal area and vertical, then vertical alone."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    coverage = warehouse.table("silver_territory_coverage").overwrite(
        build_territory_coverage(inputs.control)
    )
    match_rule = case_when(
        ((col(column).isNotNull(), rule) for rule, column in RULES.items()), "none"
    )
    assigned = with_candidate_territories(
        inputs.claims, coverage, inputs.control
    ).select(
        "claim_id",
        coalesce(*RULES.values()).alias("territory"),
        match_rule.alias("match_rule"),
    )
    return warehouse.table("silver_pos_claim_territories").overwrite(assigned)
