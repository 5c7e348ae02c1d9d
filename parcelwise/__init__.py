"""parcelwise: order-fulfilment back-office jobs on Spark.

Reconciles ERP sales orders with the marketplace's seller-panel history and a
ledger of shipping-label attempts, turns nested marketplace orders into priced
and stock-checked sales orders, and routes orders to carriers and labels.
Every job is a set-based DataFrame plan; see ``parcelwise.jobs`` for runnable
entry points taking ``(spark, tables_dir)``.
"""

__all__ = ["config"]
