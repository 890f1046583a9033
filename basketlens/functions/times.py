"""Column expressions on wall-clock timestamps, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, make_dt_interval, month, weekday, when

# Match exactly yyyy-MM-ddTHH:mm:ss. Year 0000 is rejected because it is not a valid calendar year.
_EVENT_TIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"


def parse_event_time(text: Column) -> Column:
    """Parse an event's ``invoice_date``, returning null for unsupported formats and invalid dates."""
    return when(text.rlike(_EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def time_slots(timestamp_col: str) -> dict[str, Column]:
    """Extract calendar dimensions from a timestamp: six-hour period of the day, ISO weekday and month."""
    return {
        "day_period": (hour(timestamp_col) / 6).cast("int"),
        "weekday": weekday(timestamp_col) + 1,
        "month": month(timestamp_col),
    }


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour, avoiding the session time zone conversion in ``date_trunc``."""
    midnight = col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp_col))
