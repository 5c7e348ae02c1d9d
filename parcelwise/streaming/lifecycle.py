"""Label lifecycle per order: deferred, pending, terminal, and expired when a deferral lasts too long.

Panel snapshots and ledger entries arrive as streams and move an order's phase, which is kept as keyed state. Two
changes need no arrival about the order: one whose card says that it ships tomorrow is released at the cut-off hour,
and a deferral expires after a fixed time. Both are event-time timers, so they fire once the streams have passed their
time. Every change of phase is written once, across restarts.

State is read and written per block of orders with consecutive ids, not per order: orders placed at about the same time
are also shipped at about the same time, so few blocks change with each arrival.

Events may arrive in any order. One that is older than what its order has shown since is written with ``late`` set.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from parcelwise import config as C
from parcelwise.functions.clock import DAY_US, HOUR_US
from parcelwise.functions.common import contains_any, null_if_sentinel
from parcelwise.session import durable
from parcelwise.sources.sales_orders import current_orders
from parcelwise.streaming.common import read_state, rocksdb_state, run_available

TERMINAL_STATUSES = ("En camino", "Finalizadas")
LEDGER_PHASES = {C.NOT_FOR_TODAY: "deferred", C.PENDING: "pending", C.GUIDE_OBTAINED: "terminal", C.PICKED_UP: "terminal",
                 C.SHIPPED: "terminal", C.DELIVERED: "terminal", C.CANCELLED: "terminal"}
CHANGES = "order_id long, phase string, at timestamp, late boolean"
NEVER = int(np.iinfo(np.int64).max)
# Orders are followed in blocks of 2**12 consecutive ids.
ORDER_BLOCK_BITS = 12


def order_keys(sales_orders: DataFrame) -> DataFrame:
    """(key, order_id): the transactions under which the panel may list each current order."""
    cur = current_orders(sales_orders, ["channel_ref", "pack_id"])
    keys = F.array_distinct(F.array(null_if_sentinel("channel_ref"), null_if_sentinel("pack_id")))
    return cur.select(F.explode(keys).alias("key"), "order_id").where(F.col("key").isNotNull())


def order_block(order_id: str) -> Column:
    return F.shiftright(order_id, ORDER_BLOCK_BITS).alias("block")


def release_time(card: Column, at: Column, cutoff_hour: int = C.CUTOFF_HOUR, keywords=C.DUE_KEYWORDS,
                 offset_hours: int = C.LOCAL_OFFSET_HOURS) -> Column:
    """When a deferred order on ``card`` becomes due: the cut-off of its local day (in microseconds), else NULL."""
    local = F.unix_micros(at) + F.lit(offset_hours * HOUR_US)
    cutoff = F.floor(local / DAY_US) * F.lit(DAY_US) + F.lit((cutoff_hour - offset_hours) * HOUR_US)
    return F.when(contains_any(card, keywords), cutoff.cast("long"))


def orders_by_key(keys: DataFrame) -> DataFrame:
    """(key, block, orders): the orders behind each key, one row per block that holds any."""
    return keys.groupBy("key", order_block("order_id")).agg(F.collect_list("order_id").alias("orders"))


def panel_events(snapshots: DataFrame, listed: DataFrame) -> DataFrame:
    """What panel snapshots say about the orders in ``listed``: (block, orders, at, phase, release)."""
    status = F.trim("status_name")
    phase = (F.when(status == C.SHIP_TODAY, "pending").when(status == C.COMING_DAYS, "deferred")
             .when(status.isin(*TERMINAL_STATUSES), "terminal"))
    seen = snapshots.select(F.trim("txn_id").alias("key"), F.col("inserted_at").alias("at"), phase.alias("phase"),
                            F.when(phase == "deferred", release_time(F.col("card_name"), F.col("inserted_at"))).alias("release"))
    return seen.where(F.col("phase").isNotNull()).join(listed, "key").select("block", "orders", "at", "phase", "release")


def ledger_events(ledger: DataFrame) -> DataFrame:
    """What ledger entries say about orders, in the same shape."""
    phases = F.create_map(*[F.lit(x) for pair in LEDGER_PHASES.items() for x in pair])
    rows = ledger.select(order_block("order_id"), F.array("order_id").alias("orders"), F.col("updated_at").alias("at"), phases[F.trim("status")].alias("phase"),
                         F.lit(None).cast("long").alias("release"))
    return rows.where(F.col("phase").isNotNull())


class Phase:
    """One order's phase, when it began, the newest event seen, and when it is released."""

    def __init__(self, expiry_us: int, phase: str | None = None, since: int = 0, seen: int = -NEVER, release: int = NEVER):
        self.expiry_us, self.phase, self.since, self.seen, self.release = expiry_us, phase, since, seen, release
        self.changes: list[tuple[str, int, bool]] = []

    def enter(self, phase: str, at: int) -> None:
        if phase != self.phase:
            self.phase, self.since = phase, at
            self.changes.append((phase, at, False))

    def timer(self) -> int:
        return min(self.release, self.since + self.expiry_us) if self.phase == "deferred" else NEVER

    def pass_time(self, now: int) -> None:
        """Release or expire a deferral whose time has come by ``now``."""
        at = self.timer()
        if at <= now:
            self.enter("pending" if at == self.release else "expired", at)

    def see(self, at: int, phase: str, release: int) -> None:
        """Take an event. A terminal phase is final. An event older than the newest seen doesn't move the phase; it is
        only noted as late."""
        if at < self.seen:
            self.changes.append((phase, at, True))
        if at < self.seen or self.phase == "terminal":
            return
        self.pass_time(at)
        self.seen = at
        if phase == "deferred" and release <= at:
            phase = "pending"
        self.enter(phase, at)
        self.release = release


STATE = "orders array<struct<order_id: long, phase: string, since: long, seen: long, release: long>>"


class Follow(StatefulProcessor):
    """Keeps the phases of a block of orders as state, with a timer for the next deadline among them."""

    def __init__(self, expiry: timedelta):
        self.expiry_us = int(expiry.total_seconds()) * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("block", STATE)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known: dict[tuple, tuple] = {}  # a busy cart is named by many events, but its orders are held once
        events = pd.concat([b[["at_us", "phase", "release"]].assign(orders=[known.setdefault(o, o) for o in (tuple(x.tolist()) for x in b.orders)])
                            for b in rows]).sort_values(["at_us", "phase"])
        return self._move(timerValues, zip(events.orders, events.at_us.tolist(), events.phase, events.release.tolist()))

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._move(timerValues, ())

    def _move(self, timer_values, events) -> Iterator[pd.DataFrame]:
        kept = self.state.get() if self.state.exists() else ([],)
        block = {order_id: Phase(self.expiry_us, *phase) for order_id, *phase in kept[0]}
        timer = min((order.timer() for order in block.values()), default=NEVER)
        for orders, at, phase, release in events:
            for order_id in orders:
                if order_id not in block:
                    block[order_id] = Phase(self.expiry_us)
                block[order_id].see(at, phase, release)
        now = timer_values.getCurrentWatermarkInMs() * 1000
        for order in block.values():
            order.pass_time(now)
        self.state.update(([(i, o.phase, o.since, o.seen, o.release) for i, o in block.items()],))
        due = min(order.timer() for order in block.values())
        if due not in (timer, NEVER):
            # a timer that no longer applies finds nothing to do when it fires
            self.handle.registerTimer(due // 1000 + 1)
        changes = [(i, *change) for i, order in block.items() for change in order.changes]
        if changes:
            yield pd.DataFrame(changes, columns=["order_id", "phase", "at_us", "late"])


def phase_changes(events: DataFrame, expiry: timedelta = timedelta(days=C.REFRESH_HORIZON_DAYS), delay: str = "2 days") -> DataFrame:
    """Every change of an order's phase, from a stream of events in any order.

    Timers fire once events ``delay`` past their time have arrived. An event that comes later still counts: the time
    column isn't handed on to the state, so Spark has nothing to drop it by.
    """
    timed = events.withWatermark("at", delay).select(
        "block", "orders", F.unix_micros("at").alias("at_us"), "phase", F.coalesce("release", F.lit(NEVER)).alias("release"))
    changes = timed.groupBy("block").transformWithStateInPandas(
        Follow(expiry), "order_id long, phase string, at_us long, late boolean", "append", "eventTime")
    return changes.select("order_id", "phase", F.timestamp_micros("at_us").alias("at"), "late")


def run_lifecycle(spark: SparkSession, snapshots: DataFrame, ledger: DataFrame, keys: DataFrame, state_dir: str) -> DataFrame:
    """Follow both streams to the end of what has arrived; returns all changes of phase so far."""
    changes = phase_changes(panel_events(snapshots, durable(orders_by_key(keys))).unionByName(ledger_events(ledger)))
    out = f"{state_dir}/phase_changes"
    with rocksdb_state(spark):
        run_available(changes.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{state_dir}/checkpoint"))
    return read_state(spark, out, CHANGES)
