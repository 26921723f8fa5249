"""Expected results for the landing file jobs, computed row by row with Python's standard library parsers."""

from __future__ import annotations

import calendar
import csv
import hashlib
import io
import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate, groupby, zip_longest
from pathlib import Path
from xml.etree import ElementTree
from zoneinfo import ZoneInfo

from tarnhouse.jobs.service.tickets import PRIORITIES, STATUSES, TICKET_TYPES
from tarnhouse.jobs.shop.orders import BACKUP_FIELDS
from tests.support import read_raw

TODAY = date(2024, 6, 12)
CENT = Decimal("0.01")


def whole(text):
    return (
        int(text)
        if text is not None and re.fullmatch(r"[+-]?[0-9]+", str(text))
        else None
    )


def number(text):
    return (
        Decimal(str(text))
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", str(text))
        else None
    )


def parse_money(text):
    return None if number(text) is None else number(text).quantize(CENT, ROUND_HALF_UP)


def floating(text):
    return None if number(text) is None else float(text)


def parse_datetime(text, fmt):
    try:
        parsed = datetime.strptime(text or "", fmt)
    except ValueError:
        return None
    return parsed if parsed.strftime(fmt) == text else None


def day(text):
    return parse_datetime(text, "%Y-%m-%d") and parse_datetime(text, "%Y-%m-%d").date()


def parse_local_timestamp(text):
    return parse_datetime(text, "%Y-%m-%d %H:%M:%S")


def parse_utc_timestamp(text):
    try:
        parsed = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return parsed.astimezone(timezone.utc) if parsed.tzinfo else None


def month_end(year, month):
    return date(year, month, calendar.monthrange(year, month)[1])


def normalize_whitespace(text):
    return (
        None if text is None else re.sub(r"\s+", " ", text, flags=re.ASCII).strip(" ")
    )


def cleaned_cell(cell):
    text = normalize_whitespace(cell or "")
    return (
        None
        if re.fullmatch(r"(?i:|-|n/a|not provided|not avail)|null|NaN|\\N", text)
        else text
    )


def hash_key(value, source):
    return hashlib.sha256(f"{value}||{source}".encode()).hexdigest()


def greatest(values):
    return max((value for value in values if value is not None), default=None)


def unit_size(item, unit, global_sizes):
    item_size = greatest(
        rate["pieces"] for rate in item.get("uom_rates") or [] if rate["uom"] == unit
    )
    global_size = greatest(
        row["nvalue"] for row in global_sizes if row["key_value"] == unit
    )
    return next(
        (
            Decimal(size)
            for size in (item_size, global_size)
            if unit is not None and (size or 0) > 0
        ),
        None,
    )


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def cells(text, **dialect):
    return [
        [cell or None for cell in row]
        for row in csv.reader(io.StringIO(text, newline=""), **dialect)
        if row
    ]


def json_object(text):
    try:
        value = json.loads(text, parse_float=Decimal)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_json_lines(text):
    return [
        record for record in map(json_object, text.split("\n")) if record is not None
    ]


class ReferenceFeeds:
    """Reference implementations, with one method per job that returns its expected rows."""

    def __init__(self, folder: Path):
        self.folder = folder
        files = read_raw(folder, "landing_files")
        self.all_files = sorted(
            files, key=lambda file: (file["arrived_at"], file["file_path"])
        )

    def files(self, feed):
        return [file for file in self.all_files if file["feed"] == feed]

    def records(self, files, **dialect):
        for file in self.files(files) if isinstance(files, str) else files:
            header, *rows = cells(file["content"], **dialect) or [[]]
            yield from (defaultdict(lambda: None, zip(header, row)) for row in rows)

    def lines(self, feed):
        return [
            record
            for file in self.files(feed)
            for record in parse_json_lines(file["content"])
        ]

    def documents(self, feed):
        parsed = ((file, json_object(file["content"])) for file in self.files(feed))
        return [(file, document) for file, document in parsed if document is not None]

    def vendors(self):
        """Return each stored vendor's field values and soft-delete flag."""
        stored = {}
        columns = (
            "Vendor No.",
            "Vendor Name",
            "Address (Street)",
            "Credit-Limit",
            "Pay Terms",
            "Created On",
        )
        for _, batch in groupby(
            self.files("vendor_csv"), lambda file: file["arrived_at"]
        ):
            trimmed = (
                [(row[col] or "").strip(" ") for col in columns]
                for row in self.records(batch, escapechar="\\")
            )
            rows = {
                tuple(None if cell in ("", "NaN") else cell for cell in row)
                for row in trimmed
            }
            vendors = grouped((row for row in rows if row[0]), lambda row: row[0])
            if all(len(versions) == 1 for versions in vendors.values()):
                stored = {key: (row, True) for key, (row, _) in stored.items()}
                stored |= {
                    key: (versions[0], False) for key, versions in vendors.items()
                }
        return stored.values()

    def bronze_csv_merge(self):
        for row, deleted in self.vendors():
            yield *row[:5], deleted, (day(row[5]) or date(1900, 1, 1)).replace(day=1)

    def vendor_dimension(self):
        for (
            vendor_no,
            name,
            address,
            limit,
            terms,
            created,
        ), deleted in self.vendors():
            texts = map(cleaned_cell, (name, address, terms))
            yield hash_key(vendor_no, "VENDORS"), vendor_no, *texts, parse_money(
                limit
            ), day(created), deleted
        yield "0", *["Unknown"] * 4, None, date(1900, 1, 1), False

    def sheet_json_ingest(self):
        for file, sheet in self.documents("sheet_json"):
            rows = defaultdict(dict)
            for row in sheet.get("rows") or []:
                for cell in row.get("cells") or []:
                    for column in sheet.get("columns") or []:
                        if column["id"] == cell["columnId"]:
                            values = rows[row["rowNumber"]]
                            value = cell.get("value")
                            if value is not None:
                                text = (
                                    value.strip(" ")
                                    if isinstance(value, str)
                                    else json.dumps(value)
                                )
                                values.setdefault(
                                    re.sub(r"\W", "", column["title"], flags=re.ASCII),
                                    text,
                                )
            for row_no, values in rows.items():
                texts = map(values.get, ("TABLE_ID", "KEY_VALUE", "CVALUE", "Comment"))
                yield file["file_path"], row_no, *texts, values.get(
                    "ACTIVE_FLG"
                ) == "true"

    def product_json_ingest(self):
        def clean_value(wrapper):
            text = (wrapper or {}).get("Value")
            return normalize_whitespace(
                text and "".join(c for c in text if c not in '\r\n;)(*&^%$#@!©<>,’”/"|')
            )

        products = [
            product
            for _, document in self.documents("product_json")
            for product in document["Products"] or []
        ]
        for key, product in {
            (p.get("MdmId") or "").strip(" "): p for p in products
        }.items():
            sizes = product.get("Sizes")
            anti_static = (
                product.get("Antistatic")
                if product.get("AntiStatic") is None
                else product["AntiStatic"]
            )
            sizes_json = (
                None
                if sizes is None
                else json.dumps(sizes, separators=(",", ":"), ensure_ascii=False)
            )
            image_url = (product.get("Image") or {}).get("url")
            if key:
                yield key, clean_value(product.get("Name")), clean_value(
                    anti_static
                ), image_url, sizes_json

    def product_hub_ingest(self):
        def clean(cell):
            text = normalize_whitespace(cell or "").replace("“", '"')
            is_placeholder = text in ("", "-", "EMPTY", "NO DATA") or text.lower() in (
                "not provided",
                "not avail",
            )
            return None if is_placeholder else text

        rows = (
            tuple(
                map(
                    clean,
                    (
                        r["ITEM"] or r["ITEM_NAME"],
                        r["DESCRIPTION"],
                        r["BRAND"],
                        r["STATUS"],
                        r["ORIGIN"],
                    ),
                )
            )
            for r in self.records("hub_psv", delimiter="|")
        )
        return [
            (*group[-1], len(set(group)))
            for item, group in grouped(rows, lambda row: row[0]).items()
            if item
        ]

    def sensor_drift_ingest(self):
        for file in self.files("sensor_json"):
            readings = [
                defaultdict(lambda: None, record)
                for record in parse_json_lines(file["content"])
            ]
            values = (
                r[measure]
                for r in readings
                for measure in ("durationSecs", "wrist_score", "haptic_count")
            )
            has_schema_drift = any(isinstance(value, str) for value in values)
            for r in readings:
                reading_date = day("2022-01-01" if r["dt"] == "2022-00-00" else r["dt"])
                measures = (
                    whole(r["durationSecs"]),
                    floating(r["wrist_score"]),
                    whole(r["haptic_count"]),
                )
                yield file["file_name"], r["runId"], r[
                    "userId"
                ], reading_date, *measures, has_schema_drift

    def demand_export_ingest(self):
        for name, (file, *_) in grouped(
            self.files("demand_csv"), lambda file: file["file_name"]
        ).items():
            rows = list(map(tuple, cells(file["content"])))
            header = next((row for row in rows if row[0] == "FCST LVL"), None)
            for row in (dict(zip_longest(header, row)) for row in set(rows) if header):
                year = whole(row["ASOFYR"])
                month = whole(row["ASOFMN"])
                if year in range(1000, 10000) and month in range(1, 13):
                    for column in (
                        column for column in header if column.startswith("ACTD")
                    ):
                        m, y = map(int, column[4:].split("/"))
                        months = (
                            month_end(year, month),
                            month_end(2000 + y, m),
                            (year - 2000 - y) * 12 + month - m,
                        )
                        yield name, row["Lvl 1 Fcst"], row[
                            "Lvl 2 Fcst"
                        ], *months, whole(row[column])

    def capacity_master_validity(self):
        records = self.records("capacity_csv")
        versions = {
            (r["line"], r["plant"], r["style"], day(r["effective_date"])): r
            for r in records
        }
        for keys in grouped(
            sorted(key for key in versions if all(key)), lambda key: key[:3]
        ).values():
            for key, next_key in zip_longest(keys, keys[1:]):
                row, end = versions[key], (
                    next_key[3] - timedelta(days=1) if next_key else date(2999, 12, 12)
                )
                resources = {"Primary": row["line"]}
                if key[3] <= TODAY <= end:
                    resources |= {
                        "Secondary": row["secondary_link"],
                        "Sec Secondary": row["third_link"],
                    }
                output = whole(row["daily_output"]) or 0
                yield from (
                    (*key, kind, end, resource, output)
                    for kind, resource in resources.items()
                    if resource
                )

    def bins(self):
        distinct_rows = {
            frozenset(row.items()): row for row in self.records("plant_csv")
        }.values()
        return [
            row
            for row in distinct_rows
            if row["machine"] and parse_local_timestamp(row["made_at"])
        ]

    def production_kpis(self):
        def get_machine_day_key(row):
            made_at = parse_local_timestamp(row["made_at"])
            return (
                made_at.date()
                - timedelta(days=whole(row["shift"]) == 3 and made_at.hour < 12),
                row["machine"],
            )

        def sum_column(rows, column):
            return sum(whole(row[column]) or 0 for row in rows)

        valid_rows = (
            row
            for row in self.bins()
            if row["productno"] and row["status"] not in (None, "Suspended")
        )
        for key, day_rows in grouped(valid_rows, get_machine_day_key).items():
            total = sum_column(day_rows, "pieces")
            minutes = greatest(whole(row["working_min"]) for row in day_rows)
            for product, rows in grouped(
                day_rows, lambda r: re.sub(r"[^A-Z0-9_]", "", r["productno"].upper())
            ).items():
                pieces = sum_column(rows, "pieces")
                rejects = (
                    sum_column(
                        [r for r in rows if r["trantype"] == f"QA{n}"], "defect_qty"
                    )
                    for n in (1, 2, 3)
                )
                prorated_minutes = (
                    Decimal(pieces * (minutes or 0)) / total
                    if total > 0
                    else Decimal(0)
                )
                worked_minutes = (
                    None
                    if minutes is None
                    else int(prorated_minutes.quantize(1, ROUND_HALF_UP))
                )
                yield *key, product, pieces, *rejects, (
                    pieces / total if total > 0 else 0.0
                ), worked_minutes

    def plant_speed_fill(self):
        readings = grouped(
            self.bins(),
            lambda row: (
                row["machine"],
                parse_local_timestamp(row["made_at"]),
                row["bin_no"],
            ),
        )
        for keys in grouped(
            sorted(key for key in readings if key[2]), lambda key: key[0]
        ).values():
            speeds = [
                None,
                *(
                    greatest(whole(row["line_speed"]) for row in readings[key])
                    for key in keys
                ),
                None,
            ]
            for index, key in enumerate(keys, 1):
                choices = [
                    (speeds[index], "own"),
                    (speeds[index + 1], "next"),
                    (speeds[index - 1], "previous"),
                ]
                yield *key, *next(
                    (choice for choice in choices if choice[0] is not None),
                    (None, "none"),
                )

    def price_list_resolution(self):
        valid_rows = (
            r
            for r in self.records("price_csv")
            if r["line_type"] in ("PLL", "PBH") and whole(r["row_id"])
        )
        for line, rows in grouped(
            valid_rows, lambda row: whole(row["list_line_id"])
        ).items():
            overrides = grouped(
                (r for r in rows if r["attribute"] == "ATTRIBUTE11"),
                lambda r: whole(r["row_id"]),
            )
            base_rows = [
                r for r in rows if r["attribute"] is None and r["excluder_flag"] == "N"
            ]
            selected_rows = overrides[max(overrides)] if overrides else base_rows
            if selected_rows and line is not None:
                texts = (
                    greatest(row[column] for row in selected_rows)
                    for column in ("item_code", "uom")
                )
                yield line, *texts, greatest(
                    parse_money(row["operand"]) for row in selected_rows
                ), bool(overrides)

    def price_list_report(self):
        items = {
            item["item_code"]: item for item in read_raw(self.folder, "product_master")
        }
        global_sizes = [
            r
            for r in read_raw(self.folder, "control_rows")
            if r["table_id"] == "UOM" and r["active_flg"]
        ]
        for line, code, unit, price, _ in self.price_list_resolution():
            item, std_unit_price = items.get(code, {}), None
            size = unit_size(item, unit, global_sizes)
            if None not in (price, size, item.get("std_uom")):
                std_unit_price = float(price / size) * (
                    2 if item["std_uom"] == "PR" else 1
                )
            yield line, code, item.get("style"), item.get(
                "brand"
            ), unit, price, item.get("std_uom"), std_unit_price

    def opportunity_fact(self):
        sheet = sorted(
            read_raw(self.folder, "control_rows"), key=lambda row: row["row_no"]
        )
        rates = [
            r
            for r in sheet
            if r["table_id"] == "CRM_RATE"
            and r["active_flg"]
            and (r["nvalue"] or 0) > 0
        ]
        statuses = {
            (False, False): "Open",
            (False, True): "Closed",
            (True, True): "Closed Won",
        }
        for key, record in {
            record.get("Id"): record for record in self.lines("opportunity_json")
        }.items():
            active_lines = [
                line for line in record.get("Lines") or [] if not line.get("Deleted")
            ]
            if key is None or record.get("Deleted") or not active_lines:
                continue
            subtotals = [
                line["Subtotal"]
                for line in active_lines
                if line.get("Subtotal") is not None
            ]
            status = statuses.get(
                (bool(record.get("IsWon")), bool(record.get("IsClosed")))
            )
            created = day(record.get("CreatedDate"))
            closes = day(record.get("CloseDate"))
            as_of = (
                TODAY
                if (greatest([created, closes]) or TODAY) > TODAY
                else created if status == "Open" else closes
            )
            currency = record.get("CurrencyIsoCode")
            currency_rates = (r for r in rates if r["key_value"] == currency)
            valid_rates = (
                r["nvalue"]
                for r in currency_rates
                if as_of and r["valid_from"] <= as_of <= r["valid_to"]
            )
            rate = 1 if currency == "USD" else next(valid_rates, None)
            amount = sum(subtotals) if subtotals else None
            yield key, status, amount, rate, (
                float(amount) / float(rate) if subtotals and rate else None
            )

    def tickets(self):
        return {
            t["id"]: defaultdict(lambda: None, t)
            for t in self.lines("ticket_json")
            if whole(t.get("id"))
        }

    def ticket_dimension(self):
        for key, ticket in self.tickets().items():
            codes = zip(
                ("status", "priority", "type"), (STATUSES, PRIORITIES, TICKET_TYPES)
            )
            labels = (
                dict(enumerate(names, 1)).get(ticket[code], "Unknown")
                for code, names in codes
            )
            levels = f"{ticket['location'] or ''}>>".split(">")
            region, country, city, *_ = (
                level.strip(" ") or "Unknown" for level in levels
            )
            yield key, *labels, (
                "AMER" if region == "Americas" else region
            ), country, city

    def ticket_status_fact(self):
        def to_utc(timestamp, zone=ZoneInfo("America/Chicago")):
            return timestamp and timestamp.replace(tzinfo=zone).astimezone(timezone.utc)

        for key, ticket in self.tickets().items():
            created, logs = (
                parse_local_timestamp(ticket["date_creation"]),
                ticket["logs"] or [],
            )
            user_added_logs = [
                log
                for log in logs
                if log["itemtype_link"] == "User" and log["old_value"] == ""
            ]
            assignments = [
                (parse_local_timestamp(log["date_mod"]), int(digits))
                for log in user_added_logs
                for digits in re.findall(r"\d+", log["new_value"])[:1]
            ]
            assigned_at, engineer = min(
                (
                    a
                    for a in assignments
                    if a[0] and a[1] in (ticket["engineers"] or [])
                ),
                default=(None, None),
            )
            is_from_email = any(log["user_name"] == "cron_mailgate" for log in logs)
            if created and created.year >= 2018:
                created = (
                    to_utc(created, timezone.utc) if is_from_email else to_utc(created)
                )
                yield key, engineer, created, to_utc(assigned_at), to_utc(
                    parse_local_timestamp(ticket["solvedate"])
                )

    def ticket_engineer_dimension(self):
        tickets = self.tickets().values()
        name_history = defaultdict(list)
        for log in (
            log
            for ticket in tickets
            for log in ticket["logs"] or []
            if log["itemtype_link"] == "User"
        ):
            name = re.split(r"[(\d]", log["new_value"])[0].strip(" ")
            numbers = re.findall(r"\d+", log["new_value"])
            if name and numbers:
                name_history[int(numbers[0])].append(
                    (parse_local_timestamp(log["date_mod"]) or datetime.min, name)
                )
        for engineer, count in Counter(
            e for ticket in tickets for e in set(ticket["engineers"] or [])
        ).items():
            _, name = max(name_history[engineer], default=(None, "Unknown"))
            yield hash_key(engineer, "HELPDESK"), engineer, count, name
        yield "0", None, None, "Unknown"

    def catalog_xml_ingest(self):
        for file in self.files("catalog_xml"):
            try:
                products = ElementTree.fromstring(file["content"]).findall("product")
            except ElementTree.ParseError:
                continue
            for product, price in (
                (product, product.find("price")) for product in products
            ):
                elements = map(
                    product.findtext, ("color", "model_name", "model_number", "size")
                )
                texts = [
                    (text or "").strip() or None
                    for text in (product.get("product_id"), *elements)
                ]
                if price is not None:
                    numbers = [
                        *map(price.get, ("base_price", "color_adj", "size_adj")),
                        price.findtext("usd"),
                    ]
                    yield *texts, *(floating((n or "").strip()) for n in numbers)

    def order_backup_ingest(self):
        offsets = list(accumulate(BACKUP_FIELDS.values(), initial=0))
        for file in self.files("backup_fixed"):
            for line in filter(None, re.split("[\r\n]", file["content"])):
                yield *(
                    line[start:end].strip(" ") or None
                    for start, end in zip(offsets, offsets[1:])
                ), file["file_name"]
        for feed, separator in (("backup_tsv", "\t"), ("backup_csv", ",")):
            for file in self.files(feed):
                for row in cells(file["content"], delimiter=separator)[1:]:
                    padded = [*row, *[None] * len(BACKUP_FIELDS)][: len(BACKUP_FIELDS)]
                    yield *(None if cell == "null" else cell for cell in padded), file[
                        "file_name"
                    ]

    def backup_lines(self):
        trimmed = (
            [(cell or "").strip(" ") for cell in row]
            for row in self.order_backup_ingest()
        )
        return [
            {k: None if v in ("", "null") else v for k, v in zip(BACKUP_FIELDS, row)}
            for row in trimmed
        ]

    def order_backup_split(self):
        def get_order_key(line):
            seconds = whole(line["submitted_at"])
            submitted = (
                None
                if seconds is None
                else datetime.fromtimestamp(seconds, timezone.utc)
            )
            *address, postal_code = (
                value for name, value in line.items() if name.startswith("shipping")
            )
            return (
                *list(line.values())[1:4],
                submitted,
                submitted and f"{submitted:%Y-%m}",
                *address,
                whole(postal_code),
            )

        for key, lines in grouped(self.backup_lines(), get_order_key).items():
            total = sum(
                (whole(x["product_quantity"]) or 0)
                * (parse_money(x["product_sold_price"]) or 0)
                for x in lines
            )
            yield *key, len(lines), total, any(
                "-" in (line["sales_rep_ssn"] or "") for line in lines
            )

    def stream_order_append(self):
        for file, order in self.documents("order_json"):
            address = order.get("shippingAddress") or {}
            submitted = parse_utc_timestamp(order.get("submittedAt"))
            ids = map(order.get, ("orderId", "customerId", "salesRepId"))
            header = (
                file["file_name"],
                *ids,
                submitted,
                submitted and f"{submitted:%Y-%m}",
            )
            for item in order.get("products") or [{}]:
                values = (
                    item.get("productId"),
                    whole(item.get("quantity")),
                    parse_money(item.get("soldPrice")),
                )
                yield *header, address.get("state"), whole(address.get("zip")), *values

    def sales(self):
        """Yield (order, rep, state, product, quantity, price) for every order line across all years."""
        for line in self.backup_lines():
            ids = map(
                line.get,
                ("order_id", "sales_rep_id", "shipping_address_state", "product_id"),
            )
            yield *ids, whole(line["product_quantity"]), parse_money(
                line["product_sold_price"]
            )
        yield from (
            (row[1], row[3], row[6], *row[8:]) for row in self.stream_order_append()
        )

    def orders_per_state(self):
        counts = Counter(
            state
            for _, state in {
                (sale[0], sale[2]) for sale in self.sales() if sale[0] is not None
            }
        )
        ranked = sorted(
            counts, key=lambda state: (-counts[state], state is None, state)
        )
        return [(state, counts[state], rank) for rank, state in enumerate(ranked, 1)]

    def green_product_prices(self):
        green = {
            product[0] for product in self.catalog_xml_ingest() if product[1] == "green"
        } - {None}
        reps = {
            line["sales_rep_id"]
            for line in self.backup_lines()
            if "-" in (line["sales_rep_ssn"] or "")
        } - {None}
        prices = [
            s[5]
            for s in self.sales()
            if s[1] in reps and s[2] == "NC" and s[3] in green and s[5] is not None
        ]
        mean = float(sum(prices)) / len(prices) if prices else None
        return [
            (len(prices), mean, min(prices, default=None), max(prices, default=None))
        ]

    def top_sales_rep(self):
        catalog = grouped(self.catalog_xml_ingest(), lambda product: product[0])
        names = defaultdict(list)
        for line in self.backup_lines():
            if all(name := (line["sales_rep_first_name"], line["sales_rep_last_name"])):
                names[line["sales_rep_id"]].append(name)
        profits = defaultdict(Decimal)
        for _, rep, _, product, quantity, price in self.sales():
            list_price = parse_money(greatest(entry[8] for entry in catalog[product]))
            if None not in (rep, product, quantity, price, list_price) and names[rep]:
                profits[min(names[rep])] += (price - list_price) * quantity
        return [
            (*name, profits[name])
            for name in sorted(profits, key=lambda name: (-profits[name], name))[:1]
        ]

    def people_dedup(self):
        def get_dedup_key(r):
            names = (
                r[name] and r[name].lower()
                for name in ("firstName", "middleName", "lastName")
            )
            return (
                *names,
                r["ssn"] and r["ssn"].replace("-", ""),
                r["gender"],
                r["birthDate"],
                r["salary"],
            )

        for key, records in grouped(
            self.records("people_txt", delimiter=":"), get_dedup_key
        ).items():
            variants = (
                [r[name] for name in ("firstName", "middleName", "lastName", "ssn")]
                for r in records
            )
            yield *key, len(records), *min(variants)

    def stream_game_weekly_users(self):
        devices = {row["device_id"] for row in self.records("device_csv")} - {None}
        events = (record.get("eventParams") or {} for record in self.lines("game_json"))
        valid_events = (
            e
            for e in events
            if parse_utc_timestamp(e.get("client_event_time"))
            and e.get("device_id") in devices
        )
        weeks = grouped(
            valid_events,
            lambda event: parse_utc_timestamp(event["client_event_time"])
            .isocalendar()
            .week,
        )
        return [
            (week, len({event["device_id"] for event in group}), len(group))
            for week, group in weeks.items()
        ]
