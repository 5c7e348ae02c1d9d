"""Business constants shared by the jobs.

The values below are the back office's own vocabulary (Spanish panel words,
status codes, cut-off hours). They are defaults: every operator takes them as
keyword arguments so a run can override them.
"""

from __future__ import annotations

# Local business time is a fixed UTC offset (UTC-6), not a named zone.
LOCAL_OFFSET_HOURS = -6

# Text that stands for a missing value in ERP exports.
SENTINELS = ("", "False", "NULL", "None")
# The ledger database also writes lower-case 'null'.
LEDGER_SENTINELS = ("", "False", "NULL", "None", "null")

# Seller-panel status words, stored with accents.
SHIP_TODAY = "Envíos de hoy"
COMING_DAYS = "Próximos días"
DAY_STATUSES = (SHIP_TODAY, COMING_DAYS)

# A card containing one of these words ships tomorrow; after the cut-off hour
# it is due today.
DUE_KEYWORDS = ("Mañana",)
CUTOFF_HOUR = 14

# Team and tracking words that make an ERP order a marketplace pickup order.
MARKETPLACE_TEAM = "team_mercadolibre"
PICKUP_MODES = ("colecta", "flex", "drop off")
# Marker appended to tracking text once the label was handled.
HANDLED_MARKER = " / "

# Ledger statuses.
PENDING = "pending"
GUIDE_OBTAINED = "guide_obtained"
NOT_FOR_TODAY = "not_for_today"
PICKED_UP = "picked_up"
SHIPPED = "shipped"
DELIVERED = "delivered"
CANCELLED = "cancelled"
UNKNOWN_PANEL_STATUS = "unknown"
# A ledger order group with a row in one of these is closed for retries.
BLOCKING_STATUSES = (PICKED_UP, SHIPPED, DELIVERED, GUIDE_OBTAINED, NOT_FOR_TODAY, CANCELLED)
# Marketplace order states that end the label work.
CLOSED_ORDER_STATES = ("cancelled", "delivered")

LOOKBACK_DAYS = 20
REFRESH_HORIZON_DAYS = 60
RETRY_BATCH = 100
CART_CHUNK = 10
LABEL_RETENTION_DAYS = 31

# Label-service messages.
UNKNOWN_REASON = "Motivo desconocido"
WARNING_PREFIX = "Advertencia"
LABEL_MEMBER = "Etiqueta de envio.txt"
LABEL_ANCHOR = "^FS^XZ"

# Pricing.
VAT_RATE = 0.16
SINGLE_ORDER_FEE = 17.5
CART_FEE = 0.0
AUTO_CONFIRM_COMMENT = "AUTOCONFIRMADO"
KIT_MARKER = "COMBO"
SUPPLIER_BRANDS = ("urrea", "lock", "surtek")
FULFILMENT = "fulfillment"
