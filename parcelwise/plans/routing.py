"""Route: which carrier and label an order gets, and whether it may be printed now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise import config as C
from parcelwise.functions.common import null_if_sentinel
from parcelwise.functions.text import infer_carrier, marketplace_from_team, parse_tracking_carrier

# Carrier guides that mean the marketplace's own pickup or drop-off service.
MARKETPLACE_GUIDES = ("colecta", "flex", "drop off")
NOT_FOUND = "NO ENCONTRADO"
INTERNAL_LOGISTICS = "Logistica interna"


def rules_of(label_rules: DataFrame, kind: str) -> DataFrame:
    """One kind of routing rule. The rule table has a fixed, small size, so it is broadcast."""
    return F.broadcast(label_rules.where(F.col("kind") == kind))


def with_inferred_carrier(orders: DataFrame) -> DataFrame:
    """Adds marketplace, inferred carrier, guide and ``cleared`` (cleared rows lose all three)."""
    ic = infer_carrier("carrier", "tracking_ref")
    o = orders.withColumn("_ic", ic)
    cleared = F.col("_ic.cleared")
    return o.select(
        *[c for c in orders.columns if c != "carrier"],
        F.when(~cleared, F.col("_ic.carrier")).alias("carrier"),
        F.when(~cleared, marketplace_from_team("team")).alias("marketplace"),
        F.when(~cleared, null_if_sentinel("tracking_ref")).alias("guide"),
        cleared.alias("cleared"))


def lookup_label_case(inferred: DataFrame, label_rules: DataFrame) -> DataFrame:
    """Label case by (marketplace, carrier) and label type by carrier, exact and case-sensitive."""
    cases = rules_of(label_rules, "case").select(F.col("marketplace").alias("_m"), F.col("carrier").alias("_c"),
                                                 "label_case")
    types = rules_of(label_rules, "type").select(F.col("carrier").alias("_t"), "label_type")
    cases = cases.groupBy("_m", "_c").agg(F.min("label_case").alias("label_case"))
    types = types.groupBy("_t").agg(F.min("label_type").alias("label_type"))
    j = (inferred.join(cases, (inferred["marketplace"] == cases["_m"]) & (inferred["carrier"] == cases["_c"]), "left")
         .join(types, inferred["carrier"] == types["_t"], "left"))
    display = (F.when(F.col("label_case").isNotNull(), F.col("carrier"))
               .when(F.col("label_type").isNotNull(), F.col("label_type")).otherwise(F.lit(NOT_FOUND)))
    return j.drop("_m", "_c", "_t").withColumn("display", display)


def route_expr(team, guide_stored, carrier, label_type, label_case):
    """Ordered label-route rules; the first that holds decides."""
    mp = F.coalesce(F.lower(team) == C.MARKETPLACE_TEAM, F.lit(False))
    guide = F.when(mp & guide_stored.isNull(), F.lit("colecta")).otherwise(guide_stored)
    low = F.lower(guide)
    marketplace_guide = F.coalesce(low.isin(*MARKETPLACE_GUIDES), F.lit(False))
    paquet = F.coalesce(label_type == "PaquetExpress", F.lit(False))
    fedex_or_case = F.coalesce(low.contains("fedex"), F.lit(False)) | F.coalesce(label_case.between(6, 18), F.lit(False))
    return (F.when(guide.isNull() & carrier.isNull() & ~mp, "no_guide")
            .when(label_type.isNotNull() & ~mp, "carrier")
            .when(guide.isNull(), "incomplete")
            .when(mp & ~marketplace_guide & ~paquet, "carrier")
            .when(fedex_or_case, "carrier")
            .when(mp, "marketplace")
            .otherwise("unroutable"))


def route_labels(current: DataFrame, label_rules: DataFrame) -> DataFrame:
    """Route of each current order: carrier label, marketplace label or a failure class."""
    looked = lookup_label_case(with_inferred_carrier(current), label_rules)
    r = route_expr(F.col("team"), null_if_sentinel("tracking_ref"), F.col("carrier"), F.col("label_type"),
                   F.col("label_case"))
    return looked.withColumn("route", r)


def assign_carrier(current: DataFrame, label_rules: DataFrame, default_code: str = "DEFINED") -> DataFrame:
    """Carrier text to store (internal logistics for Flex) and the carrier id of the tracking's code."""
    carriers = rules_of(label_rules, "carrier").where(F.col("carrier") != default_code).select(
        F.col("carrier").alias("_code"), F.col("ref_id").alias("carrier_id"))
    carriers = carriers.groupBy("_code").agg(F.min("carrier_id").alias("carrier_id"))
    code = F.when(F.col("tracking_ref").isNotNull(), parse_tracking_carrier("tracking_ref").getField("carrier_code"))
    o = current.withColumn("_code_o", code)
    j = o.join(carriers, o["_code_o"] == carriers["_code"], "left")
    new = F.when(F.coalesce(F.col("tracking_ref").contains("Flex"), F.lit(False)), F.lit(INTERNAL_LOGISTICS)) \
        .otherwise(F.col("carrier"))
    return j.select("order_id", new.alias("new_carrier"), "carrier_id")
