"""Business-time conversions.

Epochs become GMT+8 wall times by pure arithmetic on ``timestamp_ntz``, so
the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.config import BUSINESS_OFFSET_MS, TIME_FORMAT

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def business_time(epoch_ms: Column | str) -> Column:
    """Epoch milliseconds to GMT+8 wall time (``timestamp_ntz``), keeping milliseconds."""
    ms = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    return F.timestamp_add("MILLISECOND", ms + F.lit(BUSINESS_OFFSET_MS), F.expr(_EPOCH_NTZ))


def seconds_to_business_time(epoch_s: Column | str) -> Column:
    """Epoch seconds to GMT+8 wall time (``timestamp_ntz``)."""
    s = F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    return F.timestamp_add("SECOND", s + F.lit(BUSINESS_OFFSET_MS // 1000), F.expr(_EPOCH_NTZ))


def is_business_time_text(text: Column) -> Column:
    """True when ``text`` is a real calendar time written ``yyyy-MM-dd HH:mm:ss``."""
    return F.try_to_timestamp(text, F.lit(TIME_FORMAT)).isNotNull() & text.rlike(
        r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
    )


def parse_business_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` business time text to ``timestamp_ntz``; bad text gives NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(is_business_time_text(t), F.to_timestamp_ntz(t, F.lit(TIME_FORMAT)))
