"""The pipeline for a single billing run, from shipments to billable lines and errors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.concurrency import run_concurrently
from lotledger.operators.accounts import attach_accounts, resolve_state, with_accounts
from lotledger.operators.allocation import Allocation, allocate
from lotledger.operators.demand import build_demand, consolidate, unserved_demand
from lotledger.operators.lots import PreparedLots, prepare_lots
from lotledger.operators.orders import item_prices
from lotledger.operators.pricing import price_lines, split_errors
from lotledger.operators.products import aggregate_listings
from lotledger.operators.relational import union_all
from lotledger.operators.shipments import ITEM_KEY, drop_already_billed
from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.sources.tables import Inputs
from lotledger.storage.scratch import materialize


class DuplicateKeys(ValueError):
    """Raised for duplicate keys when ``fail_on_duplicates`` is set. ``Billing.duplicate_keys`` lists them."""


class Billing:
    """The stages of a billing run. Each is evaluated lazily, and the inputs are never modified.

    ``scope`` names non-null columns, present in every input, that identify independent runs, such as the
    data folder or the seller. All those runs are processed together in the same Spark jobs.
    """

    def __init__(
        self,
        inputs: Inputs,
        rules: BillingRules = DEFAULT_RULES,
        scope: Sequence[str] = (),
    ) -> None:
        self.inputs = inputs
        self.rules = rules
        self.scope = tuple(scope)
        self._carries_states = False

    def with_states(self) -> Billing:
        """Look up the buyer's state once per item and propagate it to the lines, unless the demand is already built."""
        self._carries_states = True
        return self

    @cached_property
    def unbilled(self) -> DataFrame:
        """The shipments to bill in this run."""
        shipments, billed = self.inputs.tables("shipments", "billed").values()
        return drop_already_billed(shipments, billed, self.rules, self.scope)

    @cached_property
    def item_parcels(self) -> DataFrame:
        """The unbilled shipments with a non-null item key, for per-item processing."""
        shipments, billed = self.inputs.tables("shipments", "billed").values()
        return drop_already_billed(
            shipments, billed, self.rules, self.scope, by_item=True
        )

    @cached_property
    def _states(self) -> DataFrame:
        return resolve_state(
            *self.inputs.tables("tax_b2c", "tax_b2b").values(), self.scope
        )

    @cached_property
    def _listings_and_prices(self) -> tuple[DataFrame, DataFrame]:
        products, order_lines = self.inputs.tables("products", "order_lines").values()
        return aggregate_listings(products, self.scope), item_prices(
            order_lines, self.rules, self.scope
        )

    @cached_property
    def _duplicates(self) -> DataFrame:
        listings, prices = self._listings_and_prices
        return union_all(
            [listings.filter("product_rows > 1"), prices.filter("price_rows > 1")]
        )

    @property
    def duplicate_keys(self) -> DataFrame:
        """Listings with multiple ``product_rows`` and items with multiple ``price_rows``, whether shipped or not."""
        return self._duplicates.select(
            *self.scope, *ITEM_KEY, "product_rows", "price_rows"
        )

    def store_demand_and_duplicates(self) -> None:
        """Materialize demand and duplicates in one query to reuse the scans and shuffles of products and order lines."""
        combined = union_all(
            [self.demand.withColumn("is_demand", F.lit(True)), self._duplicates]
        )
        combined = materialize(combined, "demand", compact=True)
        self.stored_demand = combined.filter("is_demand").select(*self.demand.columns)
        self._duplicates = combined.filter(F.isnull("is_demand"))

    def refuse_duplicates(self) -> None:
        if self.rules.fail_on_duplicates and (count := self.duplicate_keys.count()):
            raise DuplicateKeys(
                f"{count} keys stand on several product rows or priced order lines"
            )

    def demand_for(self, items: DataFrame) -> DataFrame:
        """Build demand from consolidated items, using this run's products and prices."""
        self.refuse_duplicates()
        states = self._states if self._carries_states else None
        return build_demand(
            items, *self._listings_and_prices, self.rules, self.scope, states
        )

    @cached_property
    def demand(self) -> DataFrame:
        """The demand in units, with one row per unbilled item."""
        return self.demand_for(consolidate(self.item_parcels, self.scope))

    @cached_property
    def stored_demand(self) -> DataFrame:
        """The materialized demand, for callers that read it repeatedly."""
        return materialize(self.demand, "demand", compact=True)

    @cached_property
    def lots(self) -> PreparedLots:
        return prepare_lots(
            self.inputs.stock,
            scope=self.scope,
            unknown_is_empty=self.rules.null_stock_as_zero,
        )

    @cached_property
    def allocation(self) -> Allocation:
        return allocate(
            *run_concurrently(
                self.inputs.spark, lambda: self.stored_demand, lambda: self.lots
            )
        )

    def stored(self) -> Billing:
        """Materialize the allocation, for callers that read the lines repeatedly."""
        self.allocation = self.allocation.stored()
        return self

    @property
    def lines(self) -> DataFrame:
        """All allocated lines, priced, with a ``billable`` flag. Rejected lines also consume stock."""
        return price_lines(self.allocation.lines)

    @property
    def billable(self) -> DataFrame:
        return split_errors(self.lines)[0]

    @property
    def errors(self) -> DataFrame:
        return union_all([split_errors(self.lines)[1], self.unserved_errors])

    @property
    def unserved_errors(self) -> DataFrame:
        """Demand that produced no lines and is reported as an error, with the cause in ``reasons``."""
        unserved = unserved_demand(self.stored_demand).filter(
            F.col("overflow") | F.lit(self.rules.report_unserved)
        )
        error_cols = {
            "reasons": F.array("cause"),
            "billable": F.lit(False),
            "shortage": F.lit(False),
        }
        return unserved.withColumns(error_cols).drop("cause")

    def booked(self, df: DataFrame) -> DataFrame:
        """Enrich demand or lines with the buyer's state and the account.

        Allocation depends on neither, so the tax reports are read only for outputs that include them.
        """
        if "ship_state" in df.columns:
            return with_accounts(df, self.rules, fc="booking_fc")
        return attach_accounts(
            df, self._states, self.rules, self.scope, fc="booking_fc"
        )
