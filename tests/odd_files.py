"""Small landing files covering edge cases and malformed input. All people, numbers and defects are synthetic."""

from __future__ import annotations

import json

from tarnhouse.jobs.shop.orders import BACKUP_FIELDS
from tests.support import FIRST_ARRIVAL, make_landing_files


def text(*lines: str, end: str = "\n") -> str:
    return "".join(line + end for line in lines)


def to_json_lines(*records: object) -> str:
    return text(
        *(
            record if isinstance(record, str) else json.dumps(record)
            for record in records
        )
    )


def vendor_files() -> list[dict]:
    header = "Vendor No.,Vendor Name,Address (Street),Credit-Limit,Created On"
    files = make_landing_files(
        "vendor_csv",
        text(
            header,
            'V1,"A \\"B\\", C","1 Way\nGate 2",NaN,2023-02-30',
            " V2 , Pad ,,5,2023-04-09",
            ",No number,,,",
        ),
        text("Created On,Vendor No.", "2023-04-01,v1", "2023-04-01,v1", end="\r\n"),
        text(f"{header},Pay Terms", "V2,Changed,,6,2023-05-09,Net 30", "V3,Short"),
        text(header, "V2,One,,,", "V2,Other,,,", "V9,Never loaded,,,"),
        text(header, "V1,Back again,,,", "V2,Terms gone,,6,2023-05-09"),
    )
    files[1]["arrived_at"] = FIRST_ARRIVAL
    return files


def sheet_files() -> list[dict]:
    titles = [
        "TABLE_ID",
        "KEY VALUE",
        "KEY_VALUE",
        "C-VALUE",
        "CVALUE",
        "ACTIVE_FLG",
        "Comment?",
    ]
    rows = [
        (
            1,
            [
                (0, " PORTS "),
                (3, None),
                (4, "second"),
                (3, "third"),
                (5, True),
                (6, False),
            ],
        ),
        (2, [(1, "under another title")]),
        (3, [(99, "unknown column")]),
        (1, [(2, "same row again"), (0, "later")]),
        (4, [(0, "  "), (5, False)]),
    ]
    sheet = {
        "rows": [
            {"rowNumber": n, "cells": [{"columnId": c, "value": v} for c, v in row]}
            for n, row in rows
        ],
        "columns": [
            {"id": column_id, "title": title} for column_id, title in enumerate(titles)
        ],
    }
    valid_json = json.dumps(sheet, indent=1)
    return make_landing_files(
        "sheet_json",
        valid_json,
        valid_json[:-2],
        valid_json + " trailing",
        '{"columns": [], "rows": null}',
        "",
    )


def product_files() -> list[dict]:
    products = [
        {"MdmId": "P1", "Name": {"Value": "loses"}, "Sizes": ["1"]},
        {
            "MdmId": " P1 ",
            "Name": {"Value": ' a\r\nb\t (c) © "d" '},
            "AntiStatic": {},
            "Antistatic": {"Value": "no"},
        },
        {
            "MdmId": "P2",
            "AntiStatic": None,
            "Antistatic": {"Value": "Yes!"},
            "Sizes": [],
            "antistatic": 1,
        },
        {
            "MdmId": "P3",
            "Name": {"Value": "##"},
            "Image": {"url": " x,y "},
            "Sizes": ['7"', "Größe", None],
        },
        {"MdmId": " "},
        {},
    ]
    truncated_json = '{"Products": [{"MdmId": "P9"}'
    return make_landing_files(
        "product_json",
        json.dumps({"Products": products}),
        '{"Products": null}',
        truncated_json,
    )


def hub_files() -> list[dict]:
    quoted_row = 'A|"two\nlines | ""q"" 3“"|NOT AVAIL'
    return make_landing_files(
        "hub_psv",
        text(
            "ITEM|DESCRIPTION|BRAND",
            quoted_row,
            'B|5" wide|n/a',
            "-|no item|x",
            "a|EMPTY|Empty",
        ),
        text("ORIGIN|ITEM_NAME|EXTRA", "PL01|\tA |z", "|B", "|B"),
        text("ITEM|BRAND"),
        "",
    )


def sensor_files() -> list[dict]:
    return make_landing_files(
        "sensor_json",
        to_json_lines(
            {"runId": "r", "dt": "2022-00-00", "durationSecs": 1.5, "wrist_score": 7},
            {},
            "[1]",
            "7",
            "null",
        ),
        to_json_lines(
            {"dt": "2024-1-5", "durationSecs": 5},
            {"dt": "2024-02-30", "haptic_count": "12", "wrist_score": "NaN"},
        ),
        to_json_lines(
            {"runId": "ok", "durationSecs": None}, '{"durationSecs": "cut off'
        ),
    )


def demand_files() -> list[dict]:
    header = "FCST LVL,Lvl 1 Fcst,Lvl 2 Fcst,ASOFYR,ASOFMN,ACTD1/24,ACTD12/23"
    duplicate_row = "1,A,,2024,01,5,#N/A"
    files = make_landing_files(
        "demand_csv",
        text(
            "Prop_0,Prop_1",
            duplicate_row,
            header,
            duplicate_row,
            header,
            "1,B,W,24,1,1,1",
            "1,C,W,2024,13,1,1",
        ),
        text("1,No header,W,2024,1,1,1"),
        text(header, '1,"D,E",W,2024,2,-3'),
        text(header, "1,Name seen before,W,2024,1,1,1"),
    )
    files[3]["file_name"] = files[1]["file_name"]
    return files


def capacity_files() -> list[dict]:
    header = "line,plant,style,effective_date,daily_output,secondary_link,third_link"
    return make_landing_files(
        "capacity_csv",
        text(
            header,
            "L,P,S,2024-06-12,1,X,Y",
            "L,P,S,2024-01-01,2,X,Y",
            "L,P,S,2024-06-13,3.5,X,",
        ),
        text(header, "L,,S,2024-01-01,4,,"),
        text(
            header,
            "L,P,S,2024-06-12,5,A,B",
            "L,P,S,2024-06-12,,,C",
            "M,P,S,2024-6-1,6,,",
            "M,P,S,2020-02-29,7,Z,",
        ),
    )


def plant_files() -> list[dict]:
    header = "bin_no,machine,productno,made_at,shift,status,pieces,trantype,defect_qty,working_min,line_speed"
    night_shift_row = "B1,M1, dp-1,2024-06-02 03:00:00,3,Done,100,QA1,2,5,"
    return make_landing_files(
        "plant_csv",
        text(
            header,
            night_shift_row,
            "B10,M1,DP2,2024-06-01 23:00:00,3,Done,100,QA2,x,,80",
            "B9,M1,DP2,2024-06-01 23:00:00,3,Suspended,900,,,999,1.5",
            "B2,M1,DP1,2024-06-02 12:00:00,3,Done,-5,QA3,1,60,",
            "B3,M2,DP1,2024-06-02 24:00:00,1,Done,1,,,,70",
        ),
        text(
            header,
            night_shift_row,
            "B4,M2,DP1,2024-06-02 08:00:00,1,,1,,,,",
            ",M2,---,2024-06-02 09:00:00,1,Done,,,,,90",
        ),
    )


def price_files() -> list[dict]:
    header = (
        "row_id,list_line_id,line_type,operand,item_code,uom,attribute,excluder_flag"
    )
    return make_landing_files(
        "price_csv",
        text(
            header,
            "9,1,PLL,9.00,Z,CA,ATTRIBUTE11,Y",
            "10,1,PLL,1.005,A,,ATTRIBUTE11,N",
            "11,1,PLL,50,Y,PR,,N",
        ),
        text(
            header,
            "10,1,PBH,x,,BX,ATTRIBUTE11,N",
            "1,2,PLL,3,A,PR,,N",
            "2,2,PLL,20,,BX,,N",
            "3,2,DIS,99,Z,PR,,N",
        ),
        text(header, "4,3,PLL,1,A,PR,,Y", "x,4,PLL,1,A,PR,,N", "5,,PLL,1,A,PR,,N"),
    )


def opportunity_files() -> list[dict]:
    line_item = {"Subtotal": 12345678.91}
    base_record = {
        "CurrencyIsoCode": "AUD",
        "CreatedDate": "2023-03-01",
        "CloseDate": "2023-08-01",
        "Lines": [line_item],
    }
    return make_landing_files(
        "opportunity_json",
        to_json_lines(
            {"Id": "open", **base_record},
            {"Id": "won only", **base_record, "IsWon": True},
            {
                "Id": "future",
                **base_record,
                "IsClosed": True,
                "CloseDate": "2030-01-01",
            },
            {"Id": "undated", **base_record, "IsClosed": True, "CloseDate": None},
            {
                "Id": "no amount",
                "CurrencyIsoCode": "USD",
                "Lines": [{}, line_item | {"Deleted": True}],
            },
            {"Id": "no lines", "Lines": []},
            {"Id": "deleted later", **base_record},
            base_record,
        ),
        to_json_lines(
            {"Id": "deleted later", **base_record, "Deleted": True},
            '{"Id": "open", "Deleted": true',
        ),
    )


def ticket_files() -> list[dict]:
    def make_log_entry(modified_at: str, new_value: str, **overrides: str) -> dict:
        defaults = {"user_name": "desk", "itemtype_link": "User", "old_value": ""}
        return defaults | {"date_mod": modified_at, "new_value": new_value} | overrides

    logs = [
        make_log_entry("2023-11-05 01:30:00", "Bo (9)"),
        make_log_entry("2023-11-05 01:30:00", "Al (007) 9"),
        make_log_entry("2023-11-01 00:00:00", "Not an engineer (5)"),
        make_log_entry("2023-11-01 00:00:00", "Replaces (9)", old_value="Al"),
        make_log_entry("yesterday", "Bo (9)"),
    ]
    email_logs = [make_log_entry("2023-07-01 00:00:00", "", user_name="cron_mailgate")]
    before_cutoff = {"date_creation": "2017-12-31 23:59:59"}
    in_dst_gap = {"date_creation": "2023-03-12 02:30:00"}
    return make_landing_files(
        "ticket_json",
        to_json_lines(
            {"id": 1, "status": 1, "date_creation": "2020-01-01 00:00:00"},
            {
                "id": 2,
                "status": 14,
                "priority": 0,
                "location": " > > Reno > Desk",
                **before_cutoff,
            },
            {
                "id": 3,
                "type": 3,
                "location": "americas",
                "date_creation": "2023-07-01 10:00:00",
                "logs": email_logs,
            },
            {"id": 4, "date_creation": "2023-02-30 10:00:00"},
            {"id": None},
            {"id": 2.5},
            {"id": 5, "status": 1.5, "priority": "high"},
        ),
        to_json_lines(
            {
                "id": 1,
                "location": "Americas>US",
                **in_dst_gap,
                "engineers": [9, 7],
                "logs": logs,
            },
            '{"id": 3}}x',
        ),
    )


def catalog_files() -> list[dict]:
    valid_xml = """<?xml version="1.0"?><products>
        <product product_id="p1"><color> green </color><model_name>A &amp; B</model_name>
          <model_number>007</model_number><price base_price="x" size_adj="1.5"><usd> 10.00 </usd></price></product>
        <product product_id="p1"><color>green</color><price><usd>9</usd></price></product>
        <product product_id="p2"><color>green</color><size/><price/></product>
        <product product_id="p3"><color>green</color></product><product/>
    </products>"""
    return make_landing_files(
        "catalog_xml",
        valid_xml,
        valid_xml.removesuffix("</products>"),
        "<products/>",
        "no markup",
    )


def backup_files() -> list[dict]:
    def make_row(**overrides: str) -> list[str]:
        defaults = {
            "submitted_at": "1514764799",
            "order_id": "o1",
            "sales_rep_id": "r1",
            "sales_rep_ssn": "900-00-0001",
        }
        defaults |= {
            "sales_rep_first_name": "Émile",
            "sales_rep_last_name": "Zed",
            "shipping_address_state": "NC",
        }
        defaults |= {"shipping_address_zip": "00123", "product_id": "p1"}
        defaults |= {"product_quantity": "2", "product_sold_price": "12.50"}
        return [(defaults | overrides).get(name, "") for name in BACKUP_FIELDS]

    def to_fixed_width(row: list[str]) -> str:
        return "".join(
            cell.rjust(width) for cell, width in zip(row, BACKUP_FIELDS.values())
        )

    invalid_values = {
        "customer_id": "null",
        "submitted_at": "soon",
        "product_quantity": "two",
    }
    dirty_row = make_row(order_id=" o2 ", sales_rep_first_name="Al", **invalid_values)
    quoted_row = make_row(
        order_id="o3",
        shipping_address_address='"1, ""Row""\n2"',
        shipping_address_state="",
        product_id="p2",
    )
    return [
        *make_landing_files(
            "backup_fixed",
            text(
                to_fixed_width(make_row()),
                "",
                to_fixed_width(dirty_row),
                to_fixed_width(make_row(sales_rep_id="r2"))[:150],
            ),
        ),
        *make_landing_files(
            "backup_tsv",
            text(
                *map("\t".join, [BACKUP_FIELDS, make_row(), dirty_row, make_row()[:3]]),
                end="\r\n",
            ),
        ),
        *make_landing_files(
            "backup_csv",
            text(
                *map(
                    ",".join,
                    [BACKUP_FIELDS, quoted_row, [*make_row(order_id=""), "surplus"]],
                )
            ),
        ),
    ]


def order_files() -> list[dict]:
    items = [
        {"productId": "p2", "quantity": 1, "soldPrice": 3.105},
        {"productId": "p1", "quantity": 1.5, "soldPrice": "x"},
    ]
    order = {
        "orderId": "o9",
        "salesRepId": "r1",
        "shippingAddress": {"state": "NC", "zip": "n/a"},
        "products": items,
    }
    orders = [
        order | {"submittedAt": "2020-02-01T01:00:00+02:00"},
        order | {"submittedAt": "2020-02-01T01:00:00+02:00"},
        {"orderId": "o10", "submittedAt": "2020-02-30T00:00:00Z", "products": []},
        {},
    ]
    return make_landing_files(
        "order_json",
        *(json.dumps(record, indent=1) for record in orders),
        json.dumps(order)[:-1],
    )


def people_files() -> list[dict]:
    header = "firstName:middleName:lastName:gender:birthDate:salary:ssn"
    return make_landing_files(
        "people_txt",
        text(
            header,
            "Zoé::Ames:F:1990-01-01:10:900-00-0001",
            "Zoé ::Ames:F:1990-01-01:10:900-00-0001",
            ":::::1:",
        ),
        text(
            header,
            "ZOÉ::AMES:F:1990-01-01:10:900000001",
            "zoé::ames:f:1990-01-01:10:900000001",
        ),
    )


def game_files() -> list[dict]:
    def make_event(device_id: str | None, event_time: str) -> dict:
        return {
            "eventName": "launch",
            "eventParams": {
                "device_id": device_id,
                "client_event_time": event_time,
                "amount": "?",
            },
        }

    events = [
        make_event("d1", "2024-12-30T00:00:00Z"),
        make_event("d1", "2024-01-01T00:00:00Z"),
        make_event("d2", "2024-01-01T00:30:00+01:00"),
        make_event("unknown", "2024-01-01T00:00:00Z"),
        make_event(None, "2024-01-01T00:00:00Z"),
        make_event("d1", "2024-01-01"),
    ]
    return [
        *make_landing_files(
            "game_json", to_json_lines(*events), to_json_lines(events[0], {}, "{")
        ),
        *make_landing_files(
            "device_csv",
            text("device_id,deviceType", "d1,ios", "d1,android", "d2,", ",ios"),
        ),
    ]


def all_odd_files() -> list[dict]:
    builders = [
        builder
        for name, builder in globals().items()
        if name.endswith("_files") and name != "all_odd_files"
    ]
    return [file for builder in builders for file in builder()]
