"""Map warehouse codes to regions, and regions and buyer states to ledger accounts."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.labels import first_matching_label
from lotledger.rules import DEFAULT_RULES, BillingRules

NO_REGION = "NONE"


def route_by_prefix(
    warehouse_code: Column,
    rules: BillingRules = DEFAULT_RULES,
    otherwise: str | None = None,
) -> Column:
    """Map a warehouse code to its region by prefix. Matching is case- and whitespace-sensitive."""
    conditions = {
        region.name: reduce(or_, map(warehouse_code.startswith, region.fc_prefixes))
        for region in rules.regions
    }
    return first_matching_label(conditions, otherwise)


def region_rank(region: Column, rules: BillingRules = DEFAULT_RULES) -> Column:
    """Return the region's 1-based position in the report."""
    return F.array_position(F.lit(rules.region_names), region)


def account_name(
    region: Column, state: Column, rules: BillingRules = DEFAULT_RULES
) -> Column:
    """Return the region's account name for in-state buyers, otherwise the default account name."""
    return _account_field("name", region, state, rules)


def account_code(
    region: Column, state: Column, rules: BillingRules = DEFAULT_RULES
) -> Column:
    """Return the code of the account selected by :func:`account_name`."""
    return _account_field("code", region, state, rules)


def _account_field(
    field: str, region: Column, state: Column, rules: BillingRules
) -> Column:
    values = [getattr(region_config.account, field) for region_config in rules.regions]
    value_by_region = F.map_from_arrays(F.lit(rules.region_names), F.lit(values))
    in_state_value = F.when(
        F.upper(state) == region, F.try_element_at(value_by_region, region)
    )
    return F.coalesce(in_state_value, F.lit(getattr(rules.default_account, field)))
