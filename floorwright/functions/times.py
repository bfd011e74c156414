"""Column expressions for UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
EPOCH = datetime(1970, 1, 1)


def moment(time: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Using ``lit`` directly would shift it by the system time zone."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def hours(count: int) -> Column:
    """Create an interval literal of ``count`` hours."""
    return F.expr(f"INTERVAL {count} HOURS")


def epoch_seconds(time: Column) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return (time - moment(EPOCH)).cast("bigint")


def whole_hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from ``start`` to a later ``end``."""
    return F.floor((end - start).cast("bigint") / SECONDS_PER_HOUR)


def hour_start(time: Column) -> Column:
    """Truncate ``time`` to the hour. Avoids ``date_trunc``, which depends on the session time zone."""
    return F.to_date(time).cast("timestamp_ntz") + hours(1) * F.hour(time)
