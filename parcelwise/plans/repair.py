"""Carrier repair: reassign the carrier of named orders in the ledger and the ERP."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.plans.routing import assign_carrier


def repair_by_names(ledger: DataFrame, current: DataFrame, names: DataFrame, label_rules: DataFrame) -> DataFrame:
    """Ledger and ERP carrier updates for the orders named in ``names`` (column so_name).

    The new carrier is the one the order's tracking implies (internal
    logistics for Flex, else the stored carrier) with its carrier id.
    """
    target = current.join(names.select("so_name").distinct(), "so_name", "left_semi")
    carriers = assign_carrier(target, label_rules)
    led = ledger.join(names.select("so_name").distinct(), "so_name", "left_semi").select(
        F.col("id").alias("ledger_id"), "order_id", "so_name", F.col("carrier_selection").alias("old_carrier"))
    return led.join(carriers, "order_id", "inner").select(
        "ledger_id", "order_id", "so_name", "old_carrier", "new_carrier", "carrier_id")


def carrier_mismatches(ledger: DataFrame, current: DataFrame, label_rules: DataFrame) -> DataFrame:
    """Names of orders whose ledger carrier differs from the carrier their tracking implies."""
    c = assign_carrier(current, label_rules).join(current.select("order_id", "so_name"), "order_id")
    j = ledger.select("order_id", "so_name", "carrier_selection").join(c, ["order_id", "so_name"])
    return j.where(~F.col("carrier_selection").eqNullSafe(F.col("new_carrier"))).select("so_name").distinct()
