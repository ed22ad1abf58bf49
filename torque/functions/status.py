"""Order status labels and the two notions of a completed order.

Batch reports count an order as completed only when its status is exactly
the precomposed, capitalised label. Dashboard cards are lenient and accept
any status whose lower-case form starts with 'concl', so spelling variants
('concluido', 'CONCLUÍDO', decomposed accents) count there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard status labels, as the shop's system writes them (precomposed UTF-8).
COMPLETED = "Concluído"
IN_PROGRESS = "Em andamento"
WAITING_PART = "Aguardando peça"
CANCELLED = "Cancelado"
OPEN_STATUSES = (IN_PROGRESS, WAITING_PART)

# Stock movement type that counts as outgoing (precomposed, case-sensitive).
STOCK_OUT = "Saída"

COMPLETED_PREFIX = "concl"


def completed_exact(status: Column) -> Column:
    """Completed as the batch reports define it; NULL status is not completed."""
    return F.coalesce(status == F.lit(COMPLETED), F.lit(False))


def completed_prefix(status: Column) -> Column:
    """Completed as the dashboard defines it; NULL status is not completed."""
    return F.coalesce(F.lower(status).startswith(COMPLETED_PREFIX), F.lit(False))
