"""Persist stock and billing history across runs in a ledger.

Lots and history rows are added to the ledger when they first appear in the input tables. From then on, the
ledger is the source of truth for a lot's stock. A lot is keyed by region, stock SKU, scancode and its
occurrence number among such rows, so the stock table may be renumbered. Each run commits its stock and history
atomically under a run id, so a repeated or restarted run takes effect exactly once.

An item without a billable line consumes stock but is not added to the history, so it can be billed later. Its
allocations are stored as *holds*, which are released whenever the item is allocated again.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.concurrency import run_concurrently
from lotledger.functions.numbers import sum_where
from lotledger.operators.allocation import is_only_line
from lotledger.operators.relational import lookup_join, union_all
from lotledger.operators.running import with_row_number
from lotledger.operators.shipments import ITEM_KEY, PARCEL_KEY
from lotledger.plans.billing import Billing
from lotledger.plans.refunds import allocate_refunds
from lotledger.plans.report import write_report
from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.sources.tables import Inputs
from lotledger.storage.scratch import materialize, scratch_step
from lotledger.storage.store import Store, Version

_LOT_KEY = ("scancode", "stock_sku", "region", "occurrence")
_BALANCE_KEY = ("balance", "region")
_HOLD_KEY = (*ITEM_KEY, *_BALANCE_KEY)
_MOVEMENT_COLUMNS = ("stock", "drawn_to_date", "returned_to_date")


def read_posted_stock(ledger: Store) -> DataFrame:
    """Read each lot's current ``stock``, its ``opening`` stock, and the units ``drawn_to_date`` and ``returned_to_date``."""
    return _with_balances(
        ledger.read_upserted("lots", _LOT_KEY),
        ledger.read_upserted("balances", _BALANCE_KEY),
    )


def read_posted_history(ledger: Store) -> DataFrame:
    """Read one row per billed parcel, with the ``run_id`` that billed it (null if it came from the input history)."""
    return ledger.read_appended("billed")


def resolve_run_id(run_id: str | None, output_dir: str | None) -> str:
    """Return the run id. A persistent ledger needs an explicit one, or new data would be mistaken for a rerun."""
    if output_dir and not run_id:
        raise ValueError("a run_id is needed to post to an output_dir")
    return run_id or "trial"


def post_run(
    inputs: Inputs,
    ledger: Store,
    run_id: str,
    rules: BillingRules = DEFAULT_RULES,
    with_report: bool = False,
) -> Version:
    """Bill ``inputs`` against the ledger and post the results, unless ``run_id`` has already been posted.

    Returns the version containing the run. Scratch tables are cleaned up, so one session can process many days.
    """
    if existing_version := ledger.find(run_id):
        if with_report and not existing_version.has("report"):
            raise ValueError(f"run {run_id} has already been posted, without a report")
        return existing_version

    with scratch_step(inputs.spark):
        ledger_inputs, released = _load_ledger_inputs(inputs, ledger, rules)
        run = Billing(ledger_inputs, rules)
        run = (run.with_states() if with_report else run).stored()
        writers = [
            _post_stock,
            _post_history,
            partial(_post_lines, released=released),
        ] + [write_report] * with_report
        with ledger.publish(run_id) as version:
            run_concurrently(
                inputs.spark, *[partial(writer, run, version) for writer in writers]
            )
    return version


def post_returns(run: Version, tax_items: DataFrame) -> None:
    """Restock the refunded units of a posted run's lines, applying each refund only once.

    ``tax_items`` contains all refunds to date. Later refunds never change the credits of earlier ones.
    """
    ledger = run.store
    label = f"{run.label}--returns"
    credit_keys = ["refund_seq", "lot_seq"]
    credits = allocate_refunds(tax_items, run.read("billable_lines")).select(
        *credit_keys, *_BALANCE_KEY, "units"
    )
    posted_credits = [
        version.read("returns") for version in [ledger.find(label)] if version
    ]
    if posted_credits:
        credits = materialize(
            lookup_join(
                credits,
                posted_credits[0].select(*credit_keys),
                credit_keys,
                "left_anti",
            ),
            "new-credits",
        )
    if credits.isEmpty():
        return
    returned_units = credits.groupBy(*_BALANCE_KEY).agg(
        sum_where("units").alias("units")
    )
    balances = lookup_join(
        ledger.read_upserted("balances", _BALANCE_KEY),
        returned_units,
        _BALANCE_KEY,
        "inner",
    )
    balances = balances.withColumns(
        {name: F.col(name) + F.col("units") for name in ("stock", "returned_to_date")}
    )
    with ledger.publish(label) as version:
        run_concurrently(
            ledger.spark,
            partial(version.upsert, "balances", balances.drop("units"), _BALANCE_KEY),
            partial(
                version.write_all,
                returns=union_all([credits, *posted_credits]),
                billed=run.read("billed").limit(0),
            ),
            partial(
                version.upsert,
                "lots",
                ledger.read_upserted("lots", _LOT_KEY).limit(0),
                _LOT_KEY,
            ),
            partial(
                version.upsert,
                "holds",
                ledger.read_upserted("holds", _HOLD_KEY).limit(0),
                _HOLD_KEY,
            ),
        )


def _load_ledger_inputs(
    inputs: Inputs, ledger: Store, rules: BillingRules
) -> tuple[Inputs, list[DataFrame]]:
    """Return the inputs merged with the ledger's stock and history, and the holds released back into that stock."""
    billed = inputs.billed.withColumn("is_new", F.lit(True))
    input_lots = inputs.stock.withColumnRenamed("stock", "opening")
    lots = with_row_number(input_lots, _LOT_KEY[:-1], ["seq"], "occurrence").withColumn(
        "is_changed", F.lit(True)
    )
    if not ledger.count():
        initial_balance_cols = {
            "stock": F.col("opening"),
            **dict.fromkeys(_MOVEMENT_COLUMNS[1:], F.lit(0).cast("bigint")),
        }
        stock = lots.withColumns(
            {
                "balance": _balance_key(),
                "is_released": F.lit(False),
                **initial_balance_cols,
            }
        )
        released = []
    else:
        history = read_posted_history(ledger)
        billed = union_all(
            [
                history,
                lookup_join(
                    billed, history.select(*PARCEL_KEY), PARCEL_KEY, "left_anti"
                ),
            ]
        )
        unbilled_items = (
            Billing(inputs.replacing(billed=billed), rules)
            .unbilled.select(*ITEM_KEY)
            .distinct()
        )
        holds = materialize(
            lookup_join(
                ledger.read_upserted("holds", _HOLD_KEY),
                unbilled_items,
                ITEM_KEY,
                "left_semi",
            ),
            "holds",
        )
        stock = _with_balances(
            _merge_lots(ledger.read_upserted("lots", _LOT_KEY), lots),
            _release_holds(ledger, holds),
        )
        released = [holds.drop("units")]
    return (
        inputs.replacing(
            stock=materialize(stock, "booked-stock", compact=True), billed=billed
        ),
        released,
    )


def _post_stock(run: Billing, version: Version) -> None:
    """Upsert the new and renumbered lots, and the closing stock of each balance that changed."""
    stock = run.inputs.stock
    version.upsert(
        "lots",
        stock.filter("is_changed").select(*_LOT_KEY, "seq", "mrp", "opening"),
        _LOT_KEY,
    )
    changed_stock = run.allocation.closing_stock(stock).filter(
        F.col("is_released") | (F.col("drawn") > 0)
    )
    changed_stock = changed_stock.withColumns(
        {
            "stock": F.col("closing"),
            "drawn_to_date": F.col("drawn_to_date") + F.col("drawn"),
        }
    )
    version.upsert(
        "balances",
        changed_stock.select(*_BALANCE_KEY, *_MOVEMENT_COLUMNS).distinct(),
        _BALANCE_KEY,
    )


def _post_history(run: Billing, version: Version) -> None:
    """Append the new history rows and the parcels of every item with a billable line."""
    parcels = run.item_parcels.join(
        run.billable.select(*ITEM_KEY).distinct(), list(ITEM_KEY), "left_semi"
    )
    newly_billed = (
        parcels.select(*PARCEL_KEY)
        .distinct()
        .withColumn("run_id", F.lit(version.label))
    )
    version.write(
        "billed",
        union_all(
            [
                newly_billed,
                run.inputs.billed.filter("is_new").select(*PARCEL_KEY).distinct(),
            ]
        ),
    )


def _post_lines(run: Billing, version: Version, released: list[DataFrame]) -> None:
    """Write the billable lines for later refunds, and upsert the allocations of items with no billable line as holds."""
    allocations = _with_balance_keys(
        run.lines.filter(~F.col("shortage")), run.inputs.stock
    )
    version.write(
        "billable_lines",
        allocations.filter("billable").select(
            *_HOLD_KEY, "lot_seq", "moq", "allocated"
        ),
    )
    # Only an item with several lines can have both a billable and a rejected one.
    partly_billed = run.billable.filter(~is_only_line()).select(*ITEM_KEY).distinct()
    new_holds = lookup_join(
        allocations.filter(~F.col("billable")), partly_billed, ITEM_KEY, "left_anti"
    ).select(*_HOLD_KEY, "allocated")
    version.upsert(
        "holds",
        union_all([new_holds, *released])
        .groupBy(*_HOLD_KEY)
        .agg(sum_where("allocated").alias("units")),
        _HOLD_KEY,
    )


def _with_balance_keys(allocations: DataFrame, stock: DataFrame) -> DataFrame:
    """Add the ``balance`` key to each allocation. Only lots without a scancode require a lookup."""
    missing_scancode = F.isnull("scancode")
    balance_lookup = stock.filter(missing_scancode).select(
        F.col("seq").alias("lot_seq"), *_BALANCE_KEY
    )
    joined = lookup_join(
        allocations.filter(missing_scancode),
        balance_lookup,
        ["lot_seq", "region"],
        "inner",
    )
    return (
        allocations.filter(~missing_scancode)
        .withColumn("balance", _scancode_balance_key())
        .unionByName(joined)
    )


def _balance_key() -> Column:
    """Build a key that identifies a lot's balance within its region and is stable across runs."""
    fallback_key = F.concat_ws(":", F.lit("lot"), "occurrence", "stock_sku")
    return F.coalesce(_scancode_balance_key(), fallback_key)


def _scancode_balance_key() -> Column:
    return F.concat(F.lit("code:"), "scancode")


def _with_balances(lots: DataFrame, balances: DataFrame) -> DataFrame:
    """Join each lot to its balance, falling back to its opening stock if the balance has never been drawn on."""
    joined = lookup_join(
        lots.withColumn("balance", _balance_key()), balances, _BALANCE_KEY
    )
    stock = F.when(F.isnull("drawn_to_date"), F.col("opening")).otherwise(
        F.col("stock")
    )
    return joined.withColumn("stock", stock).fillna(0, list(_MOVEMENT_COLUMNS[1:]))


def _release_holds(ledger: Store, holds: DataFrame) -> DataFrame:
    hold_totals = holds.groupBy(*_BALANCE_KEY).agg(sum_where("units").alias("units"))
    balances = lookup_join(
        ledger.read_upserted("balances", _BALANCE_KEY), hold_totals, _BALANCE_KEY
    )
    units = F.zeroifnull("units")
    updated_cols = {
        "stock": F.col("stock") + units,
        "drawn_to_date": F.col("drawn_to_date") - units,
    }
    return balances.withColumns(updated_cols | {"is_released": units > 0}).drop("units")


def _merge_lots(ledger_lots: DataFrame, input_lots: DataFrame) -> DataFrame:
    """Return the input lots in input order, preferring the ledger's ``mrp`` and ``opening``, then the ledger-only lots."""
    ledger_entry = F.struct("seq", "mrp", "opening").alias("entry")
    is_new = F.isnull("entry")
    current_lots = lookup_join(
        input_lots, ledger_lots.select(*_LOT_KEY, ledger_entry), _LOT_KEY
    )
    preserved_cols = {
        name: F.when(is_new, F.col(name)).otherwise(F.col("entry")[name])
        for name in ("mrp", "opening")
    }
    current_lots = current_lots.withColumns(
        preserved_cols | {"is_changed": is_new | (F.col("seq") != F.col("entry.seq"))}
    ).drop("entry")

    ledger_only = materialize(
        lookup_join(ledger_lots, input_lots.select(*_LOT_KEY), _LOT_KEY, "left_anti"),
        "absent-lots",
    )
    ledger_only = with_row_number(ledger_only, ["region"], ["seq", *_LOT_KEY], "place")
    max_seq = F.zeroifnull(input_lots.agg(F.max("seq")).scalar())
    ledger_only = ledger_only.withColumns(
        {
            "seq": max_seq + F.col("place"),
            "is_changed": F.col("seq") != max_seq + F.col("place"),
        }
    )
    return current_lots.unionByName(ledger_only.drop("place"))
