"""Column-level functions: timestamps, ids, electrical measures, validation.

Each returns a ``Column`` built from Spark's built-in expressions, so it runs
inside whole-stage code generation with no Python on the executors.
"""

from meterlake.functions.ids import meter_id_from_number
from meterlake.functions.measures import (
    active_power,
    clamp_current,
    energy_increment_ukwh,
    kwh_to_ukwh,
    milliwatts,
    power_factor,
    reactive_power,
    round3,
    ukwh_increment,
)
from meterlake.functions.timestamps import (
    batch_label,
    canonical_timestamp_text,
    epoch_to_timestamp,
    is_iso_datetime,
    iso_timestamp_from_epoch,
    parse_event_time,
)
from meterlake.functions.validation import is_number, parse_number

__all__ = [
    "active_power",
    "batch_label",
    "canonical_timestamp_text",
    "clamp_current",
    "energy_increment_ukwh",
    "epoch_to_timestamp",
    "is_iso_datetime",
    "is_number",
    "iso_timestamp_from_epoch",
    "kwh_to_ukwh",
    "meter_id_from_number",
    "milliwatts",
    "parse_event_time",
    "parse_number",
    "power_factor",
    "reactive_power",
    "round3",
    "ukwh_increment",
]
