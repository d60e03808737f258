"""Points in time as columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def moment(when: dt.datetime) -> Column:
    """A timestamp without zone that reads as ``when`` does, in whatever time zone the driver runs; an aware time is
    turned into UTC first."""
    if when.tzinfo is not None:
        when = when.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(when.isoformat(sep=" ")).cast("timestamp_ntz")
