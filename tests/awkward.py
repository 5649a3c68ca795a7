"""Generate small input tables with a high rate of dirty data and edge cases. All values are synthetic."""

import random
from datetime import date, datetime, timedelta

NAN, INF = float("nan"), float("inf")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "nan",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "é",
    "～",
    "\U0001f600",
]
SKUS = [f"FBA-K{number}" for number in range(1, 14)]
EDGE_CASE_SKUS = [
    "fba-k1",
    " FBA-K2 ",
    "FBA-K",
    "FBA-KK3",
    "FBA-é1",
    "MFN-1",
    "FBA-" + "x" * 300,
]
STOCK_SKUS = ["M1", "M2", "M3", "M4", "M5", "M6", "=M1", "", None]
WAREHOUSES = ["BOM5", "PNQ3", "BLR7", "AMD2", "DEL4"] * 4 + [
    "XHJW",
    "MAA4",
    "bom5",
    " BLR7",
    "",
    None,
]
REGIONS = ["MAHARASHTRA", "KARNATAKA", "GUJARAT", "HARYANA"]
STATES = [region.title() for region in REGIONS] * 3 + [
    "Goa",
    " Gujarat",
    "HARYANA\xa0",
    "Karnatka",
    "Mahārāshtra",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    " ",
    "free",
    "NaN",
    "Infinity",
    "12d",
    "1,299.00",
    "0x10",
    "1e999",
    "٣",
    "1_0",
    "0",
    "-0",
]
AMOUNTS = ["100", "99.90", " 250.5\t", "1e2", ".5", "7.", "+30", "-20", "4000", "12\n"]
ADJUSTMENT_COLUMNS = ["ship_price", "wrap_price", "item_promo", "ship_promo"]
OTHER_STATUSES = [None, "shipped", "Shipped ", "Cancelled", "Pending"]


def generate_edge_case_tables(seed: int, orders: int = 220) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_inject(
        edge_cases: list, default: object, probability: float = 0.1
    ) -> object:
        return choice(edge_cases) if rng.random() < probability else default

    def generate_timestamp() -> datetime:
        return datetime(2025, 4, 20) + timedelta(
            days=rng.randrange(80), hours=choice([0, 12])
        )

    def add_jitter(start: datetime, hours: int) -> datetime:
        return start + timedelta(
            hours=choice([0, 1, hours, -hours, 200]), microseconds=choice([0, 0, 1, -1])
        )

    order_ids = (
        [f"O{number}" for number in range(orders)]
        + ["O1"] * (orders // 3)
        + ["o2", " O3", *EDGE_CASE_TEXTS]
    )
    items = [
        {
            "order_id": choice(order_ids),
            "sku": maybe_inject(
                EDGE_CASE_SKUS + EDGE_CASE_TEXTS, choice(SKUS + SKUS[:1] * 6)
            ),
            "at": generate_timestamp(),
        }
        for _ in range(2 * orders)
    ]
    shipments = [
        item
        | {
            "qty": maybe_inject([None, 0, -1, -3, 11], rng.randint(1, 4)),
            "fc": choice(WAREHOUSES),
            "shipment_id": maybe_inject([None], rng.randrange(10 * orders)),
            "shipped_at": maybe_inject([None], item["at"]),
            "reported_at": add_jitter(item["at"], 24),
        }
        for item in items + rng.choices(items, k=orders)
    ]
    shipments += [
        row | {"reported_at": add_jitter(row["at"], 24)}
        for row in rng.choices(shipments, k=orders // 3)
    ]
    billed = [
        row
        | maybe_inject(
            [
                {"qty": 9},
                {"fc": None},
                {"sku": "nan"},
                {"sku": "fba-k1"},
                {"qty": None},
            ],
            {},
            0.4,
        )
        for row in rng.choices(shipments, k=orders // 2)
    ]
    billed += [
        row | {"sku": "FBA-K", "qty": 12}
        for row in shipments
        if (row["sku"], row["qty"]) == ("FBA-K1", 2)
    ][:5]
    products = [
        {
            "sku": sku,
            "moq": maybe_inject([None, 0, -2], rng.randint(1, 3), 0.2),
            "stock_sku": choice([*STOCK_SKUS, "M9"]),
        }
        for sku in SKUS[1:-1]
        + rng.choices(SKUS[1:], k=5)
        + ["fba-k2", " FBA-K2", "MFN-1", "", None, None]
    ]
    products.append(
        {
            "sku": "FBA-K1",
            "moq": 1,
            "stock_sku": "M1",
            "title": "\U0001f600 ",
            "category": " ",
        }
    )
    order_lines = [
        item
        | {
            "status": maybe_inject(
                OTHER_STATUSES, choice(["Shipped", "Shipping"]), 0.2
            ),
            "item_price": maybe_inject(EDGE_CASE_AMOUNTS, choice(AMOUNTS)),
            **{
                name: maybe_inject(EDGE_CASE_AMOUNTS + AMOUNTS, None)
                for name in ADJUSTMENT_COLUMNS
            },
            "qty": maybe_inject([None, 0, -1], rng.randint(1, 4)),
            "purchased_at": maybe_inject([None], item["at"]),
            "updated_at": maybe_inject([None], add_jitter(item["at"], 72)),
        }
        for item in rng.sample(items, k=len(items) * 9 // 10)
        + rng.choices(items, k=orders // 3)
    ]

    def generate_tax_report(state_column: str, num_rows: int) -> list[dict]:
        return [
            {
                "order_id": choice(order_ids),
                state_column: maybe_inject(EDGE_CASE_TEXTS, choice(STATES), 0.2),
                "postal_code": maybe_inject(
                    EDGE_CASE_TEXTS, f"{rng.randint(400, 405)}0{rng.randint(10, 12)}"
                ),
                "txn_type": maybe_inject([None, "Refund", "shipment"], "Shipment", 0.3),
                "invoice_amt": maybe_inject(
                    [None, NAN, INF, -5.0], choice([100.0, 99.9, 250.5])
                ),
                "invoiced_on": maybe_inject([None], date(2025, rng.randint(4, 6), 1)),
            }
            for _ in range(num_rows)
        ]

    stock = [
        {
            "region": maybe_inject(["GOA", "gujarat"], choice(REGIONS), 0.05),
            "stock_sku": choice(STOCK_SKUS),
            "scancode": maybe_inject(EDGE_CASE_TEXTS[:3], f"{rng.randrange(45):04d}"),
            "mrp": maybe_inject(
                [None, NAN, 0.0, -0.0, -1.0], choice([60.0, 120.5, 300.0])
            ),
            "stock": maybe_inject([0, 0, -4, -1, None], rng.randint(1, 12), 0.2),
        }
        for _ in range(orders * 2 // 3)
    ]
    tables = {
        "shipments": shipments,
        "billed": billed,
        "products": products,
        "order_lines": order_lines,
        "tax_b2c": generate_tax_report("ship_state", 2 * orders),
        "tax_b2b": generate_tax_report("bill_state", orders // 2),
        "stock": stock,
    }
    tables["tax_items"] = _generate_tax_items(
        random.Random(seed), items + [{"order_id": "unshipped", "sku": SKUS[0]}] * 9
    )
    # The seq values do not follow row order, have gaps and can be negative.
    return {
        name: [
            row | {"seq": seq}
            for row, seq in zip(rows, rng.sample(range(-50, 10 * len(rows)), len(rows)))
        ]
        for name, rows in tables.items()
    }


def _generate_tax_items(rng: random.Random, items: list[dict]) -> list[dict]:
    return [
        item
        | {
            "report": rng.choice(["B2C", "B2B"]),
            "txn_type": rng.choice(
                ["Shipment", "Refund"] * 4 + ["Cancel", "refund", None]
            ),
            "qty": rng.choice([1, 1, 1, 2, 3, 40, 0, -1, None]),
            "invoiced_on": rng.choice(
                [None, date(2025, 4, 30), date(2025, 5, 1), date(2025, 8, 9)]
            ),
        }
        for item in rng.choices(items, k=3 * len(items))
    ]
