"""Check point-of-sale jobs that have no reference SQL against Python reference implementations on dirty data."""

from collections import defaultdict

from tarnhouse.jobs.pos.claims import pos_claim_conform, text_value_cleanup
from tarnhouse.jobs.pos.mart import global_pos_mart
from tarnhouse.plans.catalog import get_reference_sql
from tests.plain_feeds import cleaned_cell, unit_size
from tests.support import assert_rows, query_tables, read_raw


def test_text_cleanup(spark, rough_tables):
    expected = set()
    for claim in read_raw(rough_tables, "pos_claims"):
        cleaned_values = [
            cleaned_cell(claim[column])
            for column in ("end_user_name", "postal_code", "vertical")
        ]
        name, postal_code, vertical = cleaned_values
        if cleaned_values.count(None) <= 1:
            name = name.title() if name else "Unknown"
            vertical = vertical.upper() if vertical else "Unknown"
            expected.add(
                (
                    claim["claim_id"],
                    "***",
                    name,
                    postal_code,
                    vertical,
                    claim["quantity"] or 0,
                )
            )
    assert_rows(text_value_cleanup(spark, str(rough_tables)), expected)


def read_reported_sales(raw_dir):
    """Yield deduplicated claims and entries, each with its ``kind``, ``day`` and ``amount``."""
    claims = {claim["claim_id"]: claim for claim in read_raw(raw_dir, "pos_claims")}
    for row in query_tables(raw_dir, get_reference_sql(pos_claim_conform)).to_pylist():
        yield claims[row["claim_id"]] | row | {
            "kind": "END_USER",
            "day": row["invoice_date"],
        }
    for entry in {
        entry["entry_id"]: entry for entry in read_raw(raw_dir, "pos_entries")
    }.values():
        amount = (
            None
            if None in (entry["quantity"], entry["unit_price"])
            else entry["quantity"] * entry["unit_price"]
        )
        yield entry | {
            "kind": entry["entry_kind"],
            "day": entry["sold_on"],
            "amount": amount,
        }


def first_territory(sale, zip_prefix, control_tables):
    def lookup_values(table_id, key):
        return {
            row["cvalue"]
            for row in control_tables[table_id]
            if key is not None and row["key_value"] == key
        } - {None}

    def get_verticals(territory):
        return {
            vertical.strip(" ")
            for csv_value in lookup_values("TERRITORY_VERTICALS", territory)
            for vertical in csv_value.split(",")
        }

    zip_matches = {
        row["key_value"]
        for row in control_tables["TERRITORY_ZIP"]
        if zip_prefix is not None and row["cvalue"] == zip_prefix
    }
    vertical_matches = {
        territory
        for territory in zip_matches
        if sale["vertical"] in get_verticals(territory)
    }
    overrides = lookup_values("TERRITORY_OVERRIDE", sale["end_user_id"])
    defaults = lookup_values("TERRITORY_DEFAULT", sale["vertical"])
    return min(overrides or vertical_matches or defaults, default=None)


def other_territory(sale, zip_prefix, rules):
    match_values = {
        "CUSTOMER": sale["distributor"],
        "PRODUCT": sale["item_code"],
        "ZIP": zip_prefix,
    }
    candidates = []
    for rule in rules:
        kind = rule["rule_kind"]
        vertical = rule["vertical"] if rule["rule_kind"] == "ZIP" else None
        if match_values.get(kind) == rule["match_value"] and vertical in (
            None,
            sale["vertical"],
        ):
            candidates.append(
                (
                    list(match_values).index(kind),
                    vertical is None,
                    rule["row_no"],
                    rule["territory"],
                )
            )
    return min(candidates, default=[None])[-1]


def test_point_of_sale_mart(spark, rough_tables):
    control_tables = defaultdict(list)
    items = {
        item["item_code"]: item for item in read_raw(rough_tables, "product_master")
    }
    for row in read_raw(rough_tables, "control_rows"):
        if row["active_flg"]:
            control_tables[row["table_id"]].append(row)
    rules = defaultdict(list)
    groups = defaultdict(list)
    for rule in read_raw(rough_tables, "org_master"):
        if None not in (rule["match_value"], rule["territory"]):
            rules[rule["organisation"]].append(rule)
    for sale in read_reported_sales(rough_tables):
        zip_prefix = sale["postal_code"] and sale["postal_code"].strip(" ")[:3]
        territories = first_territory(sale, zip_prefix, control_tables), *(
            other_territory(sale, zip_prefix, rules[n]) for n in (2, 3)
        )
        codes = sale["item_code"], sale["distributor"], zip_prefix, *territories
        item, *dimensions = ("unknown" if code is None else code for code in codes)
        groups[sale["kind"], item, sale["day"], *dimensions].append(
            (sale["amount"], sale["quantity"])
        )

    def aggregate_group(group_key, lines):
        item = items.get(group_key[1], {})
        day = group_key[2]
        amount, cases = (sum(filter(None, values)) for values in zip(*lines))
        units_per_case = unit_size(item, "CA", control_tables["UOM"])
        standard_quantity = units_per_case and cases * float(units_per_case) / (
            2 if item.get("std_uom") == "PR" else 1
        )
        counts = len(lines), sum(None in line for line in lines)
        return (
            *group_key,
            day and int(f"{day:%Y%m%d}"),
            *counts,
            amount,
            cases,
            standard_quantity,
        )

    assert {group_key[0] for group_key in groups} == {
        "END_USER",
        "DISTRIBUTOR",
        "ADJUSTMENT",
    }
    assert_rows(
        global_pos_mart(spark, str(rough_tables)),
        [aggregate_group(*group) for group in groups.items()],
    )
