"""The ledger of shipping-label attempts (several rows per order, updated in place)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelwise.config import LEDGER_SENTINELS
from parcelwise.functions.common import null_if_sentinel

TRIMMED = ("status", "ml_status")


def normalize_ledger(ledger: DataFrame) -> DataFrame:
    """Sentinel text becomes NULL in every text column but the label markup; status words are trimmed."""
    cols = []
    for f in ledger.schema.fields:
        if isinstance(f.dataType, T.StringType) and f.name != "zpl":
            c = null_if_sentinel(f.name, LEDGER_SENTINELS)
            cols.append((F.trim(c) if f.name in TRIMMED else c).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return ledger.select(*cols)


def _missing(c: str) -> F.Column:
    return null_if_sentinel(c, LEDGER_SENTINELS).isNull()


def ledger_rules() -> list[tuple[str, F.Column]]:
    """Ledger rows a label run cannot act on, in the order they are reported."""
    return [("missing_reference", _missing("marketplace_reference")), ("missing_seller", _missing("seller_id")),
            ("missing_tracking", _missing("tracking_ref")), ("missing_status", _missing("status"))]


def quarantine_ledger(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(usable, rejects)`` of the ledger: rejects carry the first rule they fail as ``reason``."""
    from parcelwise.operators.quarantine import split_by_rules
    return split_by_rules(ledger, ledger_rules())
