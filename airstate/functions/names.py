"""Export file names.

A session's document is named after its start time shown in the export zone,
``{prefix}[_replay]_YYYYMMDD_HHMMSS{ABBR}.json``, where ABBR is the zone's
abbreviation in force at that instant as the tz database gives it (``EDT``,
``UTC``, ``-03``). Spark's ``z`` pattern prints Java's names, which differ
from the tz database's, so the stamp is formatted by a vectorised pandas UDF
with ``zoneinfo``. It runs on one row per session or export, never per
observation.
"""

from __future__ import annotations

import datetime as dt
import sys
from zoneinfo import ZoneInfo

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _stamps(micros: pd.Series, zones: pd.Series) -> pd.Series:
    out = []
    for us, zone in zip(micros, zones):
        if us is None or pd.isna(us):
            out.append(None)
            continue
        t = _EPOCH + dt.timedelta(microseconds=int(us))
        out.append(t.astimezone(ZoneInfo(zone)).strftime("%Y%m%d_%H%M%S%Z"))
    return pd.Series(out, dtype=object)


# Ship this module's functions to Python workers by value, so the UDF runs
# where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_stamp_udf = F.pandas_udf(_stamps, T.StringType())


def zone_stamp(ts: Column, tz: str) -> Column:
    """``YYYYMMDD_HHMMSS`` of ``ts`` in ``tz`` followed by the zone
    abbreviation; fractions of a second are dropped."""
    return _stamp_udf(F.unix_micros(ts), F.lit(tz))


def export_file_name(started_at: Column, tz: str = "UTC", prefix: str = "aircraft",
                     replay: bool = False) -> Column:
    """File name of a session's export document from its unclipped start."""
    head = f"{prefix}_replay_" if replay else f"{prefix}_"
    return F.concat(F.lit(head), zone_stamp(started_at, tz), F.lit(".json"))
