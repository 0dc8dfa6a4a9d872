"""Business vocabulary of a sale record: statuses and derived columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sale statuses exactly as the source systems write them (Portuguese):
# completed, pending, cancelled.
COMPLETED = "concluída"
PENDING = "pendente"
CANCELLED = "cancelada"
KNOWN_STATUSES = (COMPLETED, PENDING, CANCELLED)

# Wine categories of the catalog: red, white, rosé, sparkling.
RED, WHITE, ROSE, SPARKLING = "Tinto", "Branco", "Rosé", "Espumante"

# Origin country the dashboard counter follows by default (France).
FRANCE = "França"


def is_completed(status: Column | str = "status") -> Column:
    """True when the status is exactly the completed status."""
    col = F.col(status) if isinstance(status, str) else status
    return col == F.lit(COMPLETED)


def is_known_status(status: Column | str = "status") -> Column:
    """True when the status is exactly one of the three known statuses."""
    col = F.col(status) if isinstance(status, str) else status
    return col.isin(*KNOWN_STATUSES)
