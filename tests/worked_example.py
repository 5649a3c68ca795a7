"""One day of synthetic input data covering every billing rule, with manually calculated expected results."""

from tests.support import make_numbered_rows

TABLES = {
    "shipments": make_numbered_rows(
        "order_id sku qty fc",
        [
            (
                "O02",
                "FBA-B",
                5,
                "PNQ3",
            ),  # First in the file, but allocated after O01, so it has a stock shortfall.
            ("O01", "FBA-A", 2, "BOM5"),  # Pack size of two, allocated from two lots.
            (
                "O01",
                "FBA-A",
                1,
                "BLR7",
            ),  # Second warehouse; its quantity is aggregated under the first.
            ("O03", "FBA-C", 1, "XHJW"),  # Excluded warehouse.
            ("O04", "FBA-C", 1, "BLR7"),  # Already billed.
            (
                "O05",
                "FBA-C",
                2,
                "BLR7",
            ),  # Matches two order lines, which doubles the quantity.
            ("O06", "FBA-C", 1, "BLR7"),  # Sold above list price.
            ("O07", "FBA-C", 1, "BLR7"),  # An unparseable price defaults to 0.
            ("O08", "FBA-C", 1, "BLR7"),  # Cancelled, so net_amt is null.
            ("O09", "FBA-D", 3, "AMD2"),  # No matching stock row.
            ("O10", "FBA-E", 7, "DEL4"),  # Null stock is treated as unlimited.
            ("O11", "FBA-X", 1, "DEL4"),  # Unknown product.
            ("O12", "FBA-C", 1, "MAA4"),  # Warehouse not mapped to a region.
            (
                "O13",
                "MFN-F",
                1,
                "BLR7",
            ),  # The SKU lacks the FBA marker, so net_amt is null.
        ],
    ),
    "billed": make_numbered_rows(
        "order_id sku qty fc",
        [("O04", "FBA-C", 1, "BLR7"), ("O05", "FBA-C", 1, "BLR7")],
    ),
    "products": make_numbered_rows(
        "sku moq stock_sku",
        [
            ("FBA-A", 2, "MA"),
            ("FBA-B", 1, "MA"),
            ("FBA-C", 1, "MC"),
            ("FBA-D", 1, "MD"),
            ("FBA-E", 1, "ME"),
            ("MFN-F", 1, "MC"),
        ],
    ),
    "tax_b2c": make_numbered_rows(
        "order_id ship_state",
        [
            ("O01", "Maharashtra"),
            ("O01", "Goa"),
            ("O02", "Goa"),
            ("O05", None),
            ("O05", "Goa"),
            ("O10", "Haryana"),
        ],
    ),
    "tax_b2b": make_numbered_rows(
        "order_id bill_state",
        [("O02", "Maharashtra"), ("O05", "Karnataka"), ("O09", "Gujarat")],
    ),
    "order_lines": make_numbered_rows(
        "order_id sku status item_price ship_price wrap_price item_promo ship_promo",
        [
            ("O01", "FBA-A", "Shipped", "500", "60", "10", "20", "10"),
            ("O02", "FBA-B", "Shipping", "500"),
            ("O05", "FBA-C", "Shipped", "80"),
            ("O05", "FBA-C", "Shipped", "70"),
            ("O06", "FBA-C", "Shipped", "75"),
            ("O07", "FBA-C", "Shipped", "free"),
            ("O08", "FBA-C", "Cancelled", "40"),
            ("O09", "FBA-D", "Shipped", "90"),
            ("O10", "FBA-E", "Shipped", "210"),
            ("O11", "FBA-X", "Shipped", "10"),
            ("O12", "FBA-C", "Shipped", "45"),
            ("O13", "MFN-F", "Shipped", "45"),
        ],
    ),
    "stock": make_numbered_rows(
        "region stock_sku scancode mrp stock",
        [
            ("MAHARASHTRA", "MA", "L1", 100, 4),
            ("MAHARASHTRA", "MA", "L2", 120, 5),
            ("MAHARASHTRA", "MA", "L3", 130, 0),
            ("KARNATAKA", "MC", "L4", 50, -2),
            ("KARNATAKA", "MC", "L5", 50, 20),
            ("HARYANA", "ME", "L6", 40, None),
        ],
    ),
}

DEMAND_COLUMNS = ("order_id", "qty", "fc", "ship_state", "net_amt", "account_code")
DEMAND = [
    ("O01", 6, "BOM5", "Maharashtra", 540.0, "1234567890"),
    ("O02", 5, "PNQ3", "Goa", 500.0, "1234567891"),
    ("O05", 4, "BLR7", "Karnataka", 80.0, "1234567892"),
    ("O06", 1, "BLR7", None, 75.0, "1234567891"),
    ("O07", 1, "BLR7", None, 0.0, "1234567891"),
    ("O08", 1, "BLR7", None, None, "1234567891"),
    ("O09", 3, "AMD2", "Gujarat", 90.0, "1234567894"),
    ("O10", 7, "DEL4", "Haryana", 210.0, "1234567893"),
    ("O11", 0, "DEL4", None, 10.0, "1234567891"),
    ("O12", 1, "MAA4", None, 45.0, "1234567891"),
    ("O13", 1, "BLR7", None, None, "1234567891"),
]

LINE_COLUMNS = (
    "section",
    "order_id",
    "scancode",
    "allocated",
    "net_amt",
    "gross",
    "discount",
)
EXPECTED_LINES = [
    ("MAHARASHTRA", "O01", "L1", 4, 360.0, 400.0, 40.0),
    ("MAHARASHTRA", "O01", "L2", 2, 180.0, 240.0, 60.0),
    ("MAHARASHTRA", "O02", "L2", 3, 300.0, 360.0, 60.0),
    ("KARNATAKA", "O05", "L5", 4, 80.0, 200.0, 120.0),
    ("HARYANA", "O10", "L6", 7, 210.0, 280.0, 70.0),
    ("ERRORS", "O02", "L3", -2, -200.0, -260.0, -60.0),
    ("ERRORS", "O06", "L5", 1, 75.0, 50.0, -25.0),
    ("ERRORS", "O07", "L5", 1, 0.0, 50.0, 50.0),
    ("ERRORS", "O08", "L5", 1, None, 50.0, None),
    ("ERRORS", "O13", "L5", 1, None, 50.0, None),
    ("ERRORS", "O09", None, 3, 90.0, None, None),
]
