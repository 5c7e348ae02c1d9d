"""Order, team, carrier and tracking text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelwise.config import HANDLED_MARKER
from parcelwise.functions.common import col, null_if_sentinel


def marketplace_from_team(team: Column | str) -> Column:
    """Second '_' part of the lower-cased team, else the whole lower-cased team ('Team_X' gives 'x')."""
    low = F.lower(col(team))
    return F.coalesce(F.get(F.split(low, "_"), 1), low)


def text_after(text: Column, sep: str) -> Column:
    """Text after the first ``sep``; NULL when ``sep`` does not occur."""
    pos = F.locate(sep, text)
    return F.when(pos > 0, F.substr(text, pos + F.lit(len(sep))))


def text_before(text: Column, sep: str) -> Column:
    """Text before the first ``sep``; the whole text when it does not occur."""
    return F.substring_index(text, sep, 1)


def infer_carrier(carrier: Column | str, guide: Column | str) -> Column:
    """struct(carrier, cleared): the carrier, inferred from the guide text when missing.

    The guide prefix before '::' names the marketplace or carrier. Walmart
    guides starting with 'y' go to yaltec, others to the pickup carrier;
    Amazon and Coppel guides are pickups. A missing guide, or a Walmart guide
    with nothing after '::', cannot give a carrier and clears the order.
    """
    carrier = null_if_sentinel(carrier)
    guide = null_if_sentinel(guide)
    low = F.lower(guide)
    prefix = text_before(low, "::")
    rest = text_after(low, "::")
    inferred = (F.when(guide.isNull(), F.lit(None))
                .when(prefix == "walmart",
                      F.when(rest.isNull() | (rest == ""), F.lit(None))
                      .when(rest.startswith("y"), F.lit("yaltec")).otherwise(F.lit("colecta")))
                .when(prefix.isin("amazon", "coppel"), F.lit("colecta"))
                .otherwise(prefix))
    final = F.when(carrier.isNotNull(), carrier).otherwise(inferred)
    return F.struct(final.alias("carrier"), final.isNull().alias("cleared"))


def count_labels(tracking: Column | str) -> Column:
    """Guides separated by commas: commas + 1; 1 when missing."""
    t = null_if_sentinel(tracking)
    return F.coalesce(F.regexp_count(t, F.lit(",")) + 1, F.lit(1)).cast("int")


def parse_tracking_carrier(text: Column | str, default_code: str = "DEFINED") -> Column:
    """struct(tracking, carrier_code) from 'tracking|carrier'; extra parts are ignored."""
    parts = F.split(col(text), r"\|")
    code = F.trim(F.get(parts, 1))
    return F.struct(F.trim(F.get(parts, 0)).alias("tracking"),
                    F.when(code.isNull() | (code == ""), F.lit(default_code)).otherwise(code).alias("carrier_code"))


def tracking_from_card(tracking: Column | str, card: Column | str) -> Column:
    """Tracking text, falling back to the trimmed mode part of the card (before '|') when empty."""
    t = col(tracking)
    return F.when(t.isNotNull() & (t != ""), t).otherwise(F.trim(F.substring_index(col(card), "|", 1)))


def mark_tracking(tracking: Column | str, so_name: Column | str, marker: str = HANDLED_MARKER) -> Column:
    """Append '<marker><order>' once; text already carrying the marker is unchanged."""
    t = col(tracking)
    return F.when(F.coalesce(t.contains(marker), F.lit(False)), t).otherwise(
        F.concat(F.coalesce(t, F.lit("")), F.lit(marker), col(so_name)))


INTERNAL_CARRIER = "Logistica interna"


def flex_carrier(tracking: Column | str) -> Column:
    """The carrier of an order whose label was obtained: our own for Flex deliveries, else NULL (unchanged)."""
    return F.when(F.coalesce(col(tracking).contains("Flex"), F.lit(False)), INTERNAL_CARRIER)


def format_tracking(method: Column | str, number: Column | str) -> Column:
    """'method/number' with missing parts as empty text; both missing gives '/'."""
    return F.concat(F.coalesce(col(method), F.lit("")), F.lit("/"), F.coalesce(col(number), F.lit("")))


def resolve_sku(seller_sku: Column | str, custom_field: Column | str) -> Column:
    """Seller SKU, else the custom field (only when the SKU is NULL; blanks are kept)."""
    return F.coalesce(col(seller_sku), col(custom_field))


def member_ids(reference: Column | str) -> Column:
    """Order ids named by a reference: the comma list after the first ':' ('pack:1,2'), else the reference.

    Ids are trimmed and empty ones dropped.
    """
    r = col(reference)
    body = F.when(F.locate(":", r) > 0, text_after(r, ":")).otherwise(r)
    return F.filter(F.transform(F.split(body, ","), lambda x: F.trim(x)), lambda x: x != "")
