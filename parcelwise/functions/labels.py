"""Label-service answers and label text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelwise import config as C
from parcelwise.functions.common import col

FAILURE_SCHEMA = "struct<failed_shipments: array<struct<message: string>>>"

# Status words a label-service message can report, in the order they are tested,
# followed by the success word.
MESSAGE_STATUSES = ("picked_up", "shipped", "delivered", "pending")
SUCCESS_WORD = "éxito"


def utf8_text(body: Column | str) -> Column:
    """Bytes as text when they are valid UTF-8, else NULL (never raises)."""
    s = col(body).cast("string")
    return F.when(F.is_valid_utf8(s), s)


def failure_list(body: Column | str) -> Column:
    """The 'failed_shipments' list of a JSON body, NULL when the body is not such an object."""
    return F.from_json(utf8_text(body), FAILURE_SCHEMA).getField("failed_shipments")


def failure_reason(failures: Column) -> Column:
    """Message of the last failure, 'Motivo desconocido' when the list is empty or it has none."""
    last = F.try_element_at(failures, F.lit(-1))
    return F.coalesce(last.getField("message"), F.lit(C.UNKNOWN_REASON))


def classify_message(message: Column | str, statuses: Sequence[str] = MESSAGE_STATUSES) -> Column:
    """struct(status, success) implied by a label attempt's result message.

    The first 'status is <word>' found gives that word; else the success word
    gives guide_obtained; else NULL. Success means the message names neither
    an error nor a warning; a missing message counts as success.
    """
    m = col(message)
    status = F.when(F.coalesce(m.contains(SUCCESS_WORD), F.lit(False)), F.lit(C.GUIDE_OBTAINED))
    for w in reversed(list(statuses)):
        status = F.when(F.coalesce(m.contains(f"status is {w}"), F.lit(False)), F.lit(w)).otherwise(status)
    success = ~F.coalesce(m.contains("Error") | m.contains(C.WARNING_PREFIX), F.lit(False))
    return F.struct(status.alias("status"), success.alias("success"))


def base64_line(text: Column | str) -> Column:
    """Base64 of UTF-8 text on one line (no CR or LF)."""
    return F.regexp_replace(F.base64(F.encode(col(text), "UTF-8")), r"[\r\n]", "")


def stamp_label(label: Column | str, order_text: Column, anchor: str = C.LABEL_ANCHOR) -> Column:
    """Insert ' - <order>' before every occurrence of the anchor."""
    return F.replace(col(label), F.lit(anchor), F.concat(F.lit(" - "), order_text, F.lit(anchor)))
