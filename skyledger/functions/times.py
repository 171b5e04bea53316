"""Points in time as column values."""

import datetime as dt

from pyspark.sql import Column, functions as F


def moment(value) -> Column:
    """``value`` as a literal. A datetime becomes a timestamp without a time zone, so it means
    the same in every session zone."""
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value)
