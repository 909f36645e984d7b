"""A small source dataset with the edge cases that the tables' data contracts allow.

All data is synthetic, including the malformed forms, notes and questions. Values are drawn from
small sets at thresholds and rounding boundaries, so ties are frequent.
"""

from __future__ import annotations

from math import inf, nan
from random import Random

from shelfcast.sources import schemas
from tests.builders import (
    make_alert_form,
    make_decision_form,
    make_inventory_form,
    june,
    minutes_past_noon,
    question,
    make_report,
)

NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
PEAR = chr(0x1F350)
PRODUCT_NAMES = (
    "Milk",
    "milk",
    "Milk",
    "Bread",
    'Pie 9" tray',
    "Eggs, large",
    " Salt ",
    "",
    "NULL",
    None,
    "50%_off\\",
    "Two\nlines",
    "Été",
    "été",
    f"{PEAR} box",
    chr(0xFF5E),
    "Back\r\nagain",
    "#1 pick",
)
NOTES = (
    None,
    "",
    " \t",
    "fine",
    f"{WIDE_SPACE}padded{NO_BREAK_SPACE}\n",
    'a, "b"\r\nc\\',
    " " + PEAR * 499 + " cut",
)
NUMBERS = (
    "0",
    "-0",
    "+7",
    " 12.5 ",
    "0.005",
    "0.015",
    "0.00500000000000000001",
    "100",
    "099.995",
    "100.00000000000000000001",
    "-0.00000000000000000001",
    "99999999.99",
    "99999999.991",
    "1e2",
    "5.",
    ".5",
    "7\n",
    "\t7",
    "NaN",
    "",
    None,
    "9" * 50,
)
DATES = (
    "2024-06-19",
    "2024-06-20",
    "2024-06-21",
    "2024-02-29",
    "2023-02-29",
    "2024-6-20",
    "0000-01-01",
    "1066-10-14",
    "2024-06-20\n",
    " 2024-06-20",
    "",
    None,
)
QUESTION_PARTS = (
    "why is product",
    "at risk",
    "why recommended",
    "How Much To Order",
    "show stores",
    "customer",
    "urgent products",
    "BASKET",
    "bought together",
    "joke",
    "weather",
    "supplier",
    "po #",
    "risky",
    "product 0",
    "sku#1",
    "item \t# 002",
    "product 8",
    "product 99",
    "# 3",
    "store 0",
    "Store#1",
    "location 2",
    "store 77",
    "sku " + "9" * 20,
    "store " + "0" * 30 + "1",
    "'milk'",
    '"i"',
    "''",
    "'%_'",
    "'ÉTÉ\"",
    "'eggs, large'",
    "'eggs, larger'",
    "'two\nlines'",
    " " * 300,
    "\n",
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all twelve tables. Those that allow duplicates include some and are shuffled."""
    rng = Random(seed)
    tables_with_duplicates = {
        schemas.RAW_HISTORY: _generate_reports(rng, range(8, 28), stores=4),
        schemas.RAW_EVALUATION: _generate_reports(rng, range(25, 31), stores=5),
        **_generate_orders(rng),
        **_generate_forms(rng),
        schemas.QUESTIONS: _generate_questions(rng),
    }
    for rows in tables_with_duplicates.values():
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    return tables_with_duplicates | _generate_basket_catalog(rng)


def _generate_reports(rng: Random, days: range, stores: int) -> list[dict]:
    # Product 8 is discontinued early, product 0 has no sales and product 1's equal a threshold.
    pairs = [(store, product) for store in range(stores) for product in range(9)]
    keys = [
        (*pair, june(day)) for pair in pairs for day in days if pair[1] < 8 or day < 9
    ]
    sales = {0: (0,), 1: (1.5,), 5: (0,), 6: (1.5,)}
    hot_key = [(0, 0, june(days[-3]))] * (len(keys) // 2)
    sampled_keys = rng.choices(keys, k=2 * len(keys)) + hot_key
    rows = []
    for record_id, (store, product, day) in enumerate(
        rng.sample(sampled_keys, len(sampled_keys))
    ):
        row = make_report(
            record_id,
            out_for=(
                rng.choice((0, 0, 1, 6, 7, 12, 18, 24)) if (store + product) % 4 else 0
            ),
            store_id=store,
            product_id=product,
            dt=day,
            city_id=rng.choice((0, store % 2, store % 2)),
            management_group_id=(
                rng.choice((product, product, 7)) if product % 2 else product
            ),
            third_category_id=product % 2,
            sale_amount=rng.choice(
                sales.get(product, (0, 0.0001, 0.5, 1, 1.5, 2.5, 3.005, -0.5))
            ),
            discount=rng.choice((1, 1, 0.8005, 0, -0.1, 1.1, 1.1001)),
            holiday_flag=rng.choice((0, 0, 1, 2)),
            activity_flag=rng.choice((0, 1, -1)),
            precpt=rng.choice((0, 2, 2.0001, 5, 5.0001, -1)),
            avg_temperature=rng.choice((17.9999, 18, 23, 27)),
            avg_humidity=rng.choice((0, 50, 70, 100, 100.0001)),
        )
        if rng.random() < 0.15:
            length = rng.choice((0, 5, 23, 24, 24, 48))
            row["hours_sale"] = rng.choices(
                (0.0, 0.1, 0.25, None, nan, inf, -inf), k=length
            )
        if rng.random() < 0.15:
            length = rng.choice((0, 7, 24, 24, 96))
            row["hours_stock_status"] = rng.choices((0, 1, 1, None, 2, -1), k=length)
        if rng.random() < 0.1:
            row[rng.choice(list(row)[1:])] = None
        rows.append(row)
    return rows


def _generate_basket_catalog(rng: Random) -> dict[str, list[dict]]:
    products = [
        {
            "product_id": product,
            "product_name": name,
            "aisle_id": {3: None, 5: 99}.get(product, rng.randrange(3)),
            "department_id": {6: None, 7: 99}.get(product, product % 2),
        }
        for product, name in enumerate(PRODUCT_NAMES)
    ]
    aisles = enumerate(("fresh", "fresh", "Fresh", "unused"))
    departments = enumerate(("produce", "Produce", "unused"))
    return {
        schemas.BASKET_PRODUCTS: products,
        schemas.AISLES: [{"aisle_id": key, "aisle": name} for key, name in aisles],
        schemas.DEPARTMENTS: [
            {"department_id": key, "department": name} for key, name in departments
        ],
    }


def _generate_orders(rng: Random) -> dict[str, list[dict]]:
    def generate_order_lines(order_ids: range) -> list[dict]:
        return [
            {
                "order_id": order,
                "product_id": product,
                "add_to_cart_order": position,
                "reordered": rng.choice((0, 1, 1, 1, 2)),
            }
            for order in order_ids
            for position, product in enumerate(generate_basket(), start=1)
        ]

    def generate_basket() -> list[int]:
        if rng.random() < 0.1:
            return [0, 2]
        return rng.sample(range(len(PRODUCT_NAMES) + 1), rng.choice((1, 2, 3, 5, 11)))

    orders = [
        {
            "order_id": order,
            "user_id": rng.randrange(12),
            "eval_set": rng.choice(("prior",) * 8 + ("train", "Prior", "prior ")),
            "order_number": order,
            "order_dow": rng.randrange(-1, 8),
            "order_hour_of_day": 9,
            "days_since_prior_order": rng.choice((None, 0, 7.5)),
        }
        for order in range(160)
    ]
    return {
        schemas.ORDERS: orders,
        schemas.PRIOR_LINES: generate_order_lines(range(165)),
        schemas.TRAIN_LINES: generate_order_lines(range(140, 165)),
    }


def _generate_forms(rng: Random) -> dict[str, list[dict]]:
    def generate_common_fields(days: range) -> dict:
        minute = 1440 * rng.choice(days) + rng.choice((-720, -1, 0, 0, 59, 719))
        return {
            "submitted_at": minutes_past_noon(minute),
            "store_id": rng.choice((0, 0, 0, 1, 1, 2, 3, 3, 4, None)),
            "product_id": rng.choice((0, 0, 1, 1, 2, 3, 4, 8, 9, None)),
            "notes": rng.choice(NOTES),
        }

    def sample_weighted(common: tuple, rare: tuple):
        return rng.choice(common if rng.random() < 0.7 else rare)

    def sample_status_variant(*statuses: str) -> str | None:
        status = rng.choice(statuses)
        return sample_weighted(
            (status, status.lower(), f"{WIDE_SPACE}{status}\r\n"), (None, "", "DONE")
        )

    inventory = [
        make_inventory_form(
            submission_id,
            dt=sample_weighted(DATES[:2], DATES),
            sale_amount=sample_weighted(NUMBERS[:9], NUMBERS),
            discount=sample_weighted(NUMBERS[:9], NUMBERS),
            stock_status=rng.choice(
                ("In Stock", "Low Stock", "Out of Stock") * 4 + (None, "in")
            ),
            holiday_flag=rng.choice(("1", "Yes", "yes", "0", None)),
            update_existing=rng.choice((True, False, None)),
            **generate_common_fields(range(2)),
        )
        for submission_id in range(900)
    ]
    decisions = [
        make_decision_form(
            submission_id,
            decision_date=rng.choice((None, None, june(24), june(25), june(40))),
            recommended_qty=sample_weighted((5, 7.25), (None, -1, 0)),
            approved_qty=sample_weighted((5, 0.01), (None, -1, 0)),
            decision_status=sample_status_variant(
                "APPROVED", "MODIFIED", "REJECTED", "DEFERRED"
            ),
            decided_by=rng.choice((None, "", NO_BREAK_SPACE, " desk ")),
            **generate_common_fields(range(4, 7)),
        )
        for submission_id in range(400)
    ]
    alerts = [
        make_alert_form(
            submission_id,
            alert_severity=sample_weighted(
                ("HIGH", " low", PEAR * 15), (None, "x" * 16, "")
            ),
            action_status=sample_status_variant(
                "OPEN", "REVIEWED", "ACKNOWLEDGED", "RESOLVED"
            ),
            **generate_common_fields(range(2)),
        )
        for submission_id in range(90)
    ]
    return {
        schemas.INVENTORY_FORMS: inventory,
        schemas.DECISION_FORMS: decisions,
        schemas.ALERT_FORMS: alerts,
    }


def _generate_questions(rng: Random) -> list[dict]:
    return [
        question(
            question_id,
            (
                " ".join(rng.sample(QUESTION_PARTS, rng.randrange(5)))
                if question_id
                else None
            ),
            store_id=rng.choice((None,) * 5 + (0, 3, 50)),
            product_id=rng.choice((None,) * 5 + (0, 2, 50)),
        )
        for question_id in range(900)
    ]
