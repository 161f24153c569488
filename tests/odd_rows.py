"""Generate small test tables with nulls, duplicate keys, ties, boundary values and malformed documents.

All names, addresses and numbers are synthetic, and the malformed text is intentional.
Values are sampled from short lists with a fixed seed, so that edge cases often occur together.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime, timedelta
from random import Random

from tests.helpers import make_uuid

HEADER = "id заказа,uuid заказа,название товара,дата заказа,количество,ФИО,email"
RUN_TIMES = [
    datetime(2020, 3, 7, 22),
    datetime(2020, 3, 8, 2, 30),
    datetime(2020, 3, 8, 6),
    datetime(2020, 3, 9),
]

TEXTS = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "a\r\nb",
    "#x\\",
    "NA",
    "😀",
    "\uffff",
    "я" * 3000,
]
EMAILS = [f"buyer{n}@example.com" for n in range(12)]
EDGE_CASE_EMAILS = [
    None,
    "",
    " ",
    "Buyer1@Example.com",
    " buyer2@example.com ",
    "buyer3@example.com\t",
    "ПОЧТА@example.com",
]
TITLES = [f"Чайник {name}" for name in "ABCDEFGHIJKLM"] + ["", "😀", "\uffff"]
EDGE_CASE_TITLES = [None, "чайник a", " Чайник B ", "Чайнк C", "Самовар"]
PRICES = [None, 0.0, -3.5, 0.125, 1.015, 8.345, 19.99, 250.0, 1234.5]
TIMES = [
    datetime(2019, 12, 31, 23, 59, 59, 999999),
    datetime(2020, 1, 1),
    datetime(2020, 1, 1, 1),
    datetime(2020, 1, 1, 1, 0, 0, 1),
    datetime(2020, 1, 4, 1),
    datetime(2020, 3, 5, 2, 30),
    datetime(2020, 3, 8, 2, 30),
    datetime(2020, 3, 8, 3, 15),
    datetime(2020, 4, 1, 1),
    datetime(2020, 5, 1),
    datetime(2020, 6, 4, 9),
    datetime(2020, 6, 7, 9),
    datetime(2020, 12, 5, 12),
]
BIRTH_DATES = [
    None,
    date(1900, 1, 1),
    date(1990, 6, 8),
    date(1990, 6, 9),
    date(2020, 12, 1),
    date(2030, 1, 1),
]
STREETS = [
    " ул. Мира",
    " улица  Мира",
    "УЛИЦА\u00a0МИРА",
    " Мира пр-т",
    " пер. Тихий",
    " пер.Тихий",
    "",
    " ",
    " 😀",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return all twelve tables, keyed by name, with their rows shuffled."""
    rng = Random(seed)
    tables = {
        **_generate_shop_tables(rng),
        **_generate_landed_order_tables(rng),
        **_generate_region_tables(rng),
        **_generate_city_tables(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_uuid(rng: Random, number: int) -> str | None:
    valid_uuid = make_uuid(number)
    return rng.choice(
        [valid_uuid] * 20
        + [
            None,
            "",
            valid_uuid.upper(),
            valid_uuid[:-1],
            valid_uuid + "\n",
            make_uuid(0),
        ]
    )


def _generate_shop_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    order_rows = []
    for line_no in range(-5, 500):
        order_id = rng.randrange(400)
        new_order = {
            "id": choice([order_id] * 20 + [None]),
            "uuid": _generate_uuid(rng, order_id),
            "good_title": choice(TITLES * 3 + EDGE_CASE_TITLES),
            "date": choice([None, *TIMES]),
            "amount": choice([None, -1, 0, 1, 1, 2, 3]),
            "username": choice(TEXTS),
            "email": choice(EMAILS * 4 + EDGE_CASE_EMAILS),
        }
        resent_order = {
            **choice(order_rows or [new_order]),
            **dict(rng.sample(sorted(new_order.items()), choice([0, 1]))),
        }
        order_rows.append(
            {
                **choice([new_order] * 5 + [resent_order]),
                "line_no": line_no * 1000,
                "seen_at": choice(TIMES),
            }
        )
    return {
        "order_feed": order_rows,
        "payment_feed": [
            {
                "entry_no": entry_no * 500,
                "seen_at": choice(TIMES),
                "uuid": _generate_uuid(rng, choice([0, 1] + [rng.randrange(420)] * 8)),
                "success": choice([True, True, False, None]),
            }
            for entry_no in range(-100, 1200)
        ],
        "shop_customers": [
            {
                "id": number * 7 - 10,
                "name": choice(TEXTS),
                "birth_date": BIRTH_DATES[number % len(BIRTH_DATES)],
                "email": email,
                "phone": choice(
                    [None, "нет", f"+0 (000) {number // 3}", f"0000{number // 3}"]
                ),
            }
            for number, email in enumerate(
                [*EMAILS[:-1], EMAILS[0], None, None, "", "", "почта@example.com "]
            )
        ],
        "shop_goods": [
            {"row_no": row_no, "id": product_id, "name": name, "price": choice(PRICES)}
            for row_no, (product_id, name) in enumerate(
                [
                    *enumerate(TITLES),
                    (50, TITLES[0]),
                    (1, "Самовар"),
                    (2, TITLES[2]),
                    (None, None),
                    (None, TITLES[3]),
                ]
            )
        ],
        "order_target": [
            {
                "uuid": make_uuid(number),
                "name": choice(TEXTS),
                "age": choice([None, 29, 30]),
                "good_title": choice([None, *TITLES]),
                "date": choice([None, datetime(2019, 1, 1), *TIMES]),
                "payment_status": choice([True, False, None]),
                "total_price": choice(PRICES),
                "amount": choice([None, 1, 2]),
                "last_modified_at": choice([None, *TIMES]),
            }
            for number in range(0, 500, 2)
        ],
    }


def _generate_landed_order_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice

    def generate_record(run: int) -> list:
        order_id = rng.randrange(60)
        fields = [
            choice([order_id] * 25 + ["", "NA", "+1", " 1", "1.0", "9" * 19]),
            (
                choice([make_uuid(order_id)] * 9 + [make_uuid(order_id).upper()])
                if run != 2
                else make_uuid(order_id // 2)
            ),
            choice(TITLES[1:] + EDGE_CASE_TITLES),
            choice(
                ["2020-03-08 02:30:00"] * 20
                + ["NULL", "2020-02-30 00:00:00", "2020-03-08", "2020-03-08 24:00:00"]
            ),
            choice([1, 2, -3, "007"] * 5 + ["N/A", "NaN", "null", "nan", 2**31, "٣"]),
            choice(TEXTS),
            choice(EMAILS[1:]),
        ]
        if fields[0] in ("", "NA"):
            fields[1] = make_uuid(1000 + order_id)
        return choice([fields] * 15 + [fields[:-1], [*fields, ""], [], [" "], [""]])

    def generate_order_csv(run: int) -> str:
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=choice(["\n", "\r\n"]),
            quoting=choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        header = choice([HEADER] * 9 + [HEADER.upper(), HEADER + ",", " " + HEADER])
        writer.writerows(
            [
                header.split(","),
                *(generate_record(run) for _ in range(choice([0, 15, 30]))),
            ]
        )
        return choice(["", "", "\ufeff", "\n"]) + buffer.getvalue().removesuffix(
            choice(["", "\r\n"])
        )

    def generate_payment_json() -> str:
        values = ['{"success": true}'] * 3 + [
            '{"errors": ["x"], "success": false}',
            '{"success": null}',
            "{}",
            "null",
        ]
        entries = (
            f'"{make_uuid(rng.randrange(60))}" :\n{choice(values)}'
            for _ in range(choice([0, 20, 40]))
        )
        return " {" + ", ".join(entries) + "}\n"

    files = [(run, generate_order_csv(run)) for run in range(4) for _ in range(6)]
    files += [(0, body) for body in (None, "", "\n\r\n", "\ufeff", HEADER, "<html>")]
    docs = [(run, generate_payment_json()) for run in range(4) for _ in range(4)]
    docs += [
        (1, body)
        for body in (
            None,
            "",
            "[]",
            "null",
            "<html>",
            '{"a": {"success": true}',
            '{"a": {}} x',
        )
    ]
    return {
        "order_files": [
            {"file_id": n, "run_at": RUN_TIMES[run], "body": body}
            for n, (run, body) in enumerate(files)
        ],
        "payment_docs": [
            {"doc_id": n, "run_at": RUN_TIMES[run], "body": body}
            for n, (run, body) in enumerate(docs)
        ],
    }


def _generate_region_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice

    def generate_dates() -> list[str | None]:
        start = rng.randrange(3)
        labels = [
            str(date(2020, 5, 1) + timedelta(start + day))
            for day in range(choice([0, 5, 16, 30, 30, 30]))
        ]
        return [choice([label] * 20 + [None, "", labels[0]]) for label in labels]

    def generate_series() -> list[dict | None]:
        step = choice([0, 1, 5])
        totals = (
            day * step + choice([3] * 6 + [0, 9])
            for day in range(choice([3, 16, 30, 33]))
        )
        return [
            choice([{"v": total}] * 40 + [{"v": None}, {}, None]) for total in totals
        ]

    def generate_entry(invalid_weight: int) -> dict:
        info = {
            "name": choice(TEXTS[1:]),
            "population": choice([-1, 0, 1000, 1000, 3000, 25_000_000, 25_000_001]),
        }
        base_entry = {
            "info": info,
            "cases": generate_series(),
            "cured": generate_series(),
            "deaths": choice([generate_series(), generate_series(), [], None]),
        }
        invalid_overrides = [
            {"info": None},
            {"info": {"name": "x"}},
            {"info": {"population": 9}},
            {"cases": []},
            {"cured": None},
        ]
        return {
            **base_entry,
            **choice(
                [{}] * 30 + [*invalid_overrides, {"cases": None}] * invalid_weight
            ),
        }

    def generate_document() -> str:
        root = {
            "dates": generate_dates(),
            "data": {
                str(region): generate_entry(invalid_weight=1)
                for region in range(choice([0, 2, 3, 3]))
            },
        }
        root = choice(
            [root] * 12 + [None, {"data": root["data"]}, {**root, "data": None}]
        )
        return json.dumps(
            {"russia_stat_struct": root},
            indent=choice([None, 1]),
            ensure_ascii=choice([True, False]),
        )

    bodies = [generate_document() for _ in range(70)] + [
        None,
        "",
        "{}",
        "[]",
        "<html>",
        generate_document()[:-1],
        generate_document() + "}",
    ]
    return {
        "region_docs": [
            {
                "doc_id": doc_id,
                "feed_id": rng.randrange(14),
                "fetched_at": choice(TIMES[:4]),
                "body": body,
            }
            for doc_id, body in enumerate(bodies)
        ],
        "region_reports": [
            {
                "report_id": report_id,
                "fetch_id": rng.randrange(25),
                "fetched_at": choice(TIMES[:4]),
                "region_id": rng.randrange(60),
                "dates": choice([generate_dates()] * 15 + [None]),
                **generate_entry(invalid_weight=1),
            }
            for report_id in range(200)
        ],
    }


def _generate_city_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice

    def generate_record() -> dict | None:
        cells = {
            "Location": choice(
                [
                    None,
                    "без запятой",
                    *(f"город,{street}{choice(['', ', 1'])}" for street in STREETS),
                ]
            ),
            "District": choice([None, "", "Север", "север"]),
            "NumberOfAccessPoints": choice([None, -2, 0, 1, 1, 2]),
            "X": choice([None, -(2**31), 2**31 - 1, *range(-300, 300, 60)]),
            "Y": choice([None, *range(-800, 800, 80)]),
            choice(["ParkName", "LibraryName", "parkname", "Заметка"]): choice(TEXTS),
            "Capacity": choice([None, 7]),
        }
        sampled_cells = {
            name: value for name, value in cells.items() if rng.random() < 0.9
        }
        return choice(
            [{"Number": 1, "Cells": sampled_cells}] * 20
            + [{"Cells": {}}, {"Cells": None}, {}]
        )

    pages = [
        json.dumps([generate_record() for _ in range(choice([0, 5, 15]))])
        for _ in range(60)
    ]
    pages += [
        None,
        "",
        "<html>",
        json.dumps([generate_record(), generate_record()])[:-1],
        json.dumps(generate_record()),
        "[] x",
    ] * 2
    captions = ["Wi-Fi", "Точки WI-FI", "wi-fi", "Wi Fi", "Wi\u2011Fi", None]
    service_orders = [
        {
            "order_id": rng.randrange(20),
            "service_name": choice([None, None, *TITLES]),
            "ordered_at": choice([None, *TIMES]),
            "received_at": choice([None, TIMES[0]]),
        }
        for _ in range(600)
    ]
    return {
        "portal_catalog": [
            {
                "dataset_id": dataset_id,
                "list_pos": -(dataset_id // 2),
                "category_code": category,
                "caption": caption,
            }
            for dataset_id, (category, caption) in enumerate(
                [*((121, c) for c in captions), (7, "Wi-Fi"), (None, "Wi-Fi")]
            )
        ],
        "portal_pages": [
            {
                "page_id": page_id,
                "dataset_id": choice([0, 1, 2] * 3 + list(range(9))),
                "body": body,
            }
            for page_id, body in enumerate(pages)
        ],
        "service_orders": service_orders + service_orders[:50],
    }
