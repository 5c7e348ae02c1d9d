"""Payment codes and prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelwise.functions.common import col

# Marketplace payment type -> (tax payment-form code, ERP payment method id).
PAYMENT_METHODS = {
    "credit_card": ("04", 4),
    "debit_card": ("28", 18),
    "atm": ("03", 3),
    "ticket": ("01", 1),
    "prepaid_card": ("06", 6),
    "account_money": ("06", 6),
    "digital_currency": ("06", 6),
}
OTHER_PAYMENT = ("99", 21)


def map_payment_method(payment_type: Column | str) -> Column:
    """struct(tax_code, method_id) of a payment type; anything else, NULL included, is 'other'."""
    entries = []
    for k, (code, mid) in PAYMENT_METHODS.items():
        entries += [F.lit(k), F.struct(F.lit(code).alias("tax_code"), F.lit(mid).alias("method_id"))]
    found = F.try_element_at(F.create_map(*entries), F.coalesce(col(payment_type), F.lit("")))
    other = F.struct(F.lit(OTHER_PAYMENT[0]).alias("tax_code"), F.lit(OTHER_PAYMENT[1]).alias("method_id"))
    return F.coalesce(found, other)
