"""Schemas and column lists shared by every job."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine fields of a reading, in the order collectors write them.
READING_COLUMNS = [
    "meter_id",
    "timestamp",
    "voltage",
    "current",
    "active_power",
    "reactive_power",
    "frequency",
    "power_factor",
    "total_energy_kwh",
]

# Alternative names of the same nine fields used by the hand-written raw table
# definition (bound by position).
SHORT_READING_COLUMNS = [
    "meter_id",
    "ts",
    "voltage",
    "current_amp",
    "active_pow",
    "reactive_pow",
    "frequency",
    "power_fact",
    "total_energy_kwh",
]

MEASURE_COLUMNS = READING_COLUMNS[2:]

# Decimals of the averaged measures, so that their sums and means can be exact.
READING_DECIMALS = 3


def reading_schema(names=READING_COLUMNS) -> StructType:
    """The fixed schema of a reading CSV line, under the given nine names."""
    types = [StringType(), StringType()] + [DoubleType()] * 7
    return StructType([StructField(n, t, True) for n, t in zip(names, types)])


READING_SCHEMA = reading_schema()
SHORT_READING_SCHEMA = reading_schema(SHORT_READING_COLUMNS)

# A typed readings table: the nine fields plus where each row came from.
READINGS_TABLE_SCHEMA = StructType(
    READING_SCHEMA.fields
    + [
        StructField("source_file", StringType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("arrived_at", TimestampType(), True),
    ]
)

# The means computed per (meter, window), in the declared column order of the
# aggregate table.
WINDOW_METRICS = [
    ("avg_voltage", "voltage"),
    ("avg_current", "current"),
    ("avg_active_power", "active_power"),
    ("avg_reactive_power", "reactive_power"),
    ("avg_power_factor", "power_factor"),
]

# The older seven-column layout of the aggregate files, without reactive power.
LEGACY_WINDOW_METRICS = [m for m in WINDOW_METRICS if m[0] != "avg_reactive_power"]

WINDOW_SCHEMA = StructType(
    [
        StructField("meter_id", StringType(), True),
        StructField("window_start", TimestampType(), True),
        StructField("window_end", TimestampType(), True),
    ]
    + [StructField(name, DoubleType(), True) for name, _ in WINDOW_METRICS]
)

# Metrics shown on the dashboard, in panel order.
PANEL_METRICS = ["avg_voltage", "avg_power_factor", "avg_current", "avg_active_power"]

ENERGY_SNAPSHOT_SCHEMA = StructType(
    [
        StructField("meter_id", StringType(), True),
        StructField("total_energy_kwh", DoubleType(), True),
    ]
)

RAW_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("line", StringType(), True),
        StructField("modified_at", TimestampType(), True),
    ]
)

SAMPLE_SCHEMA = StructType(
    [
        StructField("sample_id", LongType(), True),
        StructField("meter_number", LongType(), True),
        StructField("epoch_seconds", DoubleType(), True),
        StructField("voltage", DoubleType(), True),
        StructField("current", DoubleType(), True),
        StructField("load_factor", DoubleType(), True),
        StructField("reactive_ratio", DoubleType(), True),
        StructField("frequency", DoubleType(), True),
    ]
)
