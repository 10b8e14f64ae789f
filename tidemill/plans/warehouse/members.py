"""The static members of the payment type and order status dimensions."""

from pyspark.sql import Column

from tidemill.functions.choices import map_value

# Payment types and their descriptions. Surrogate keys are assigned in this order, starting at 1.
PAYMENT_TYPES = {
    "credit_card": "Credit Card",
    "boleto": "Boleto Bancario",
    "voucher": "Voucher",
    "debit_card": "Debit Card",
    "not_defined": "Not Defined",
}
DEFAULT_PAYMENT_TYPE = "not_defined"

# Order statuses and their descriptions. Surrogate keys are assigned in this order, starting at 1.
ORDER_STATUSES = {
    "delivered": "Order delivered to customer",
    "shipped": "Order shipped, in transit",
    "canceled": "Order was canceled",
    "unavailable": "Product unavailable",
    "invoiced": "Invoice generated",
    "processing": "Order is being processed",
    "created": "Order created",
    "approved": "Payment approved",
}

PAYMENT_TYPE_KEYS = {name: key for key, name in enumerate(PAYMENT_TYPES, start=1)}
STATUS_KEYS = {name: key for key, name in enumerate(ORDER_STATUSES, start=1)}

COMPLETED_KEY = STATUS_KEYS["delivered"]
CANCELED_KEY = STATUS_KEYS["canceled"]
DEFAULT_STATUS_KEY = STATUS_KEYS["processing"]


def get_status_key(status: Column) -> Column:
    """Map a status to its key. Null and unrecognized values default to ``processing``."""
    return map_value(status, STATUS_KEYS, DEFAULT_STATUS_KEY).cast("bigint")


def get_payment_type_key(payment_type: Column) -> Column:
    """Map a payment type to its key. Null and unrecognized values default to ``not_defined``."""
    default = PAYMENT_TYPE_KEYS[DEFAULT_PAYMENT_TYPE]
    return map_value(payment_type, PAYMENT_TYPE_KEYS, default).cast("bigint")
