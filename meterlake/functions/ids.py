"""Meter identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical meter id: 'MTR-' and the meter number, zero-padded to at least
# five digits and never truncated (1 -> MTR-00001, 123456 -> MTR-123456).
METER_ID_FORMAT = "MTR-%05d"


def meter_id_from_number(number="meter_number") -> Column:
    """The canonical meter id of a meter number; NULL stays NULL."""
    n = F.col(number) if isinstance(number, str) else number
    return F.when(n.isNotNull(), F.format_string(METER_ID_FORMAT, n))
