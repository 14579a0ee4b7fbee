"""meterlake: electricity-meter telemetry on Spark.

Readings from meter collectors (CSV files or a typed readings table) are turned
into five-minute window averages, dashboard series, cleaned and quarantined
rows and a per-meter cumulative energy register, in batch or as a Structured
Streaming job. Every operator is a function from DataFrame to DataFrame built
from Spark's own expressions, so Catalyst prunes, pushes down and plans it.
"""

__version__ = "0.1.0"
