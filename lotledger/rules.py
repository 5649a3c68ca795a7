"""The seller's billing rules: warehouses, regions, accounts and order line eligibility."""

from __future__ import annotations

import json
from dataclasses import dataclass


@dataclass(frozen=True)
class Account:
    name: str
    code: str


@dataclass(frozen=True)
class Region:
    """A state with its own stock, served by the warehouses whose codes start with ``fc_prefixes``."""

    name: str
    fc_prefixes: tuple[str, ...]
    account: Account

    @property
    def stock_sheet(self) -> str:
        return f"{self.name.title()} Data"

    @property
    def slug(self) -> str:
        return self.name.lower().replace(" ", "_")


# Regions in report order, with their warehouse prefixes and the ledger accounts for in-state sales.
REGIONS = (
    Region("MAHARASHTRA", ("BOM", "PNQ"), Account("AMAZON(MAHARASHTRA)", "1234567890")),
    Region("KARNATAKA", ("BLR",), Account("AMAZON(KARNATAKA)", "1234567892")),
    Region("GUJARAT", ("AMD",), Account("AMAZON(GUJARAT)", "1234567894")),
    Region("HARYANA", ("DEL",), Account("AMAZON(HARYANA)", "1234567893")),
)
# The ledger account for all other sales.
DEFAULT_ACCOUNT = Account("AMAZON(OMS)", "1234567891")


@dataclass(frozen=True)
class BillingRules:
    """Configurable business rules for billing.

    Attributes:
        regions: the regions that hold stock, in report order.
        default_account: the account for interstate sales and sales whose state is unknown.
        excluded_fcs: warehouses whose shipments are never billed.
        sku_marker: the substring an order line's SKU must contain for the line to be used in shipment pricing.
        shipped_statuses: the order line statuses eligible for shipment pricing.
        match_by_composite_key: match shipments to the billing history on a concatenated key, as spreadsheets
            do. Key collisions can drop shipments that were never billed.
        fail_on_duplicates: fail the run if a listing has multiple product rows or an item has multiple priced
            order lines, instead of multiplying its quantity.
        report_unserved: report demand that has no positive quantity or no region as an error.
        null_stock_as_zero: treat null stock as zero, and demand with no matching lot as a shortage.
    """

    regions: tuple[Region, ...] = REGIONS
    default_account: Account = DEFAULT_ACCOUNT
    excluded_fcs: tuple[str, ...] = ("XHJW",)
    sku_marker: str = "FBA"
    shipped_statuses: tuple[str, ...] = ("Shipping", "Shipped")
    match_by_composite_key: bool = False
    fail_on_duplicates: bool = False
    report_unserved: bool = False
    null_stock_as_zero: bool = False

    def __post_init__(self) -> None:
        names = self.region_names
        if not names or len(set(names)) != len(names):
            raise ValueError(
                f"regions must be given and have different names, got {names}"
            )
        if any(name != name.upper() for name in names):
            raise ValueError(
                f"region names are matched with upper-case states, got {names}"
            )
        if not all(region.fc_prefixes for region in self.regions):
            raise ValueError("every region needs at least one warehouse prefix")

    @property
    def region_names(self) -> list[str]:
        return [region.name for region in self.regions]

    @property
    def stock_tables(self) -> dict[str, str]:
        """The default name of each region's stock table."""
        return {region.name: f"{region.slug}_data" for region in self.regions}

    @classmethod
    def from_json(cls, text: str) -> BillingRules:
        """Parse rules from a JSON object with this class's fields. Omitted fields keep their defaults."""
        fields = json.loads(text)
        if "regions" in fields:
            fields["regions"] = tuple(
                Region(
                    region["name"],
                    _to_string_tuple(region["fc_prefixes"]),
                    Account(**region["account"]),
                )
                for region in fields["regions"]
            )
        if "default_account" in fields:
            fields["default_account"] = Account(**fields["default_account"])
        for name in fields.keys() & {"excluded_fcs", "shipped_statuses"}:
            fields[name] = _to_string_tuple(fields[name])
        return cls(**fields)


def _to_string_tuple(values: object) -> tuple[str, ...]:
    if not isinstance(values, list) or not all(
        isinstance(value, str) for value in values
    ):
        raise ValueError(f"expected a list of strings, got {values!r}")
    return tuple(values)


DEFAULT_RULES = BillingRules()
