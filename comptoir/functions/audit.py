"""Load stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_stamp(df: DataFrame, as_of: dt.datetime | None = None, reading_columns: bool = False) -> DataFrame:
    """Add ``created_dt``, the load time: one value for the whole run (``as_of`` if given).

    With ``reading_columns`` also add ``date_lecture_complet`` (the same
    time) and ``date_lecture``, the time as ``dd/MMMM/yyyy hh:mm:ss`` text
    with the month's full name and a 12-hour clock.
    """
    stamp = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    out = df.withColumn("created_dt", stamp)
    if reading_columns:
        out = out.withColumns({
            "date_lecture_complet": F.col("created_dt"),
            "date_lecture": F.date_format(F.col("created_dt"), "dd/MMMM/yyyy hh:mm:ss"),
        })
    return out
