"""Reading times: strict ISO-8601 parsing and the collectors' text forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T', time, an optional fraction of up to six digits and an optional
# offset (Z or +hh:mm / -hh:mm). Anything else is not a reading time.
ISO_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Text forms written by the collectors.
_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
_UTC_SUFFIX = "+00:00"
_BATCH_LABEL_FORMAT = "yyyyMMdd'T'HHmmss'Z'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text="timestamp") -> Column:
    """The instant an ISO-8601 reading time denotes, or NULL.

    The offset is honoured and text without one is read as UTC, whatever the
    session time zone. Other layouts, impossible dates or hours, words and
    NULL give NULL instead of failing the job.
    """
    t = _col(text)
    with_zone = F.when(t.rlike(_OFFSET_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_DATETIME_PATTERN), with_zone.try_cast("timestamp"))


def is_iso_datetime(text="timestamp") -> Column:
    """True when the text is a valid reading time (see ``parse_event_time``)."""
    return F.coalesce(parse_event_time(text).isNotNull(), F.lit(False))


def _utc_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00`` of an instant.

    The fraction is written with six digits only when it is non-zero.
    Expects the session time zone to be UTC (see ``session.use_utc``).
    """
    has_fraction = F.pmod(F.unix_micros(ts), F.lit(1_000_000)) != 0
    fraction = F.when(has_fraction, F.concat(F.lit("."), F.date_format(ts, "SSSSSS"))).otherwise(
        F.lit("")
    )
    return F.when(
        ts.isNotNull(),
        F.concat(F.date_format(ts, _SECONDS_FORMAT), fraction, F.lit(_UTC_SUFFIX)),
    )


def canonical_timestamp_text(text="timestamp") -> Column:
    """Rewrite a reading time in the one canonical UTC text form."""
    return _utc_text(parse_event_time(text))


def epoch_to_timestamp(epoch="epoch_seconds") -> Column:
    """Seconds since the epoch (a double with whole microseconds) as a timestamp."""
    return F.timestamp_micros(F.round(_col(epoch) * F.lit(1_000_000)).cast("long"))


def iso_timestamp_from_epoch(epoch="epoch_seconds") -> Column:
    """The reading timestamp text collectors write for an epoch time."""
    return _utc_text(epoch_to_timestamp(epoch))


def batch_label(ts: Column) -> Column:
    """The UTC second containing an instant, as ``yyyyMMddTHHmmssZ``.

    The fraction is dropped, never rounded up. Used in upload file names.
    """
    return F.date_format(ts, _BATCH_LABEL_FORMAT)


def batch_label_from_epoch(epoch="epoch_seconds") -> Column:
    """``batch_label`` of an epoch time in seconds."""
    return batch_label(F.timestamp_seconds(F.floor(_col(epoch))))
