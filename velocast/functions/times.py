"""Time parsing expressions.

All parsing is wall-clock: the inputs carry no zone, so results are
``timestamp_ntz`` and never pass through the session time zone (a
daylight-saving gap in the session zone cannot move a value).  Malformed
text gives null instead of failing the job, whatever ``spark.sql.ansi.enabled``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-M-d H:m:s with an optional fraction of 1 to 6 digits; month, day,
# hour, minute and second may be unpadded.  Nothing else is accepted.
WALLCLOCK_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d{1,6})?\z"

# yyyy-M-d, the date format of the saved daily calendar.
ISO_DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}\z"

# yyyyMMddHHmmss, the time format of weather-observation files.
COMPACT_PATTERN = r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})\z"


def parse_wallclock(text: Column) -> Column:
    """Snapshot collection time ``yyyy-M-d H:m:s[.f{1,6}]`` as timestamp_ntz.

    ``.5`` is half a second; a missing fraction is a whole second; null,
    empty text, ISO ``T``/``Z`` forms, zone suffixes and other date orders
    give null, as do impossible dates such as 31 September.  A strict
    pattern decides the form; Spark's native text-to-timestamp cast, which
    accepts unpadded fields, reads the value (no field splitting, no
    per-field arithmetic).
    """
    return F.when(text.rlike(WALLCLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def parse_iso_date(text: Column) -> Column:
    """``yyyy-M-d`` text as a date; any other form, or an impossible date, gives null."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_compact(text: Column) -> Column:
    """Observation time ``yyyyMMddHHmmss`` as timestamp_ntz, else null."""
    iso = F.concat(
        F.substring(text, 1, 4), F.lit("-"), F.substring(text, 5, 2), F.lit("-"), F.substring(text, 7, 2),
        F.lit(" "), F.substring(text, 9, 2), F.lit(":"), F.substring(text, 11, 2), F.lit(":"),
        F.substring(text, 13, 2),
    )
    return F.when(text.rlike(COMPACT_PATTERN), iso.try_cast("timestamp_ntz"))


def weekday_number(date: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(date)


def weekday_name(date: Column) -> Column:
    """English weekday name, such as ``Monday``."""
    return F.date_format(date, "EEEE")


_EPOCH_NTZ = "1970-01-01 00:00:00"


def stored_epoch_seconds(record_id: Column) -> Column:
    """Epoch seconds encoded in the first 8 hex digits of a 24-hex-digit record id."""
    return F.conv(F.substring(record_id, 1, 8), 16, 10).cast("bigint")


def stored_time(record_id: Column) -> Column:
    """Insertion time of a record id as a UTC wall-clock timestamp_ntz."""
    return ntz_from_epoch_seconds(stored_epoch_seconds(record_id))


def ntz_from_epoch_seconds(seconds: Column) -> Column:
    """Epoch seconds as UTC wall-clock timestamp_ntz, independent of the session zone."""
    return F.timestamp_add("SECOND", seconds, F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def epoch_seconds_utc(ts_ntz: Column) -> Column:
    """Whole epoch seconds of a wall-clock timestamp read as UTC; the fraction is dropped."""
    return F.timestamp_diff("SECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), ts_ntz)


def hour_number(ts_ntz: Column) -> Column:
    """Whole hours from the epoch to the start of a wall-clock time's hour, independent of the session zone."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), ts_ntz)
    return ((micros - F.pmod(micros, F.lit(3_600_000_000))) / F.lit(3_600_000_000)).cast("bigint")


def ntz_from_hour_number(hours: Column) -> Column:
    """The start of an hour numbered by :func:`hour_number`."""
    return F.timestamp_add("HOUR", hours, F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
