"""Business constants: codes, time zone, horizons and date helpers."""

from __future__ import annotations

import datetime as _dt

# Business time zone offset from UTC (GMT+8), in milliseconds.
BUSINESS_OFFSET_MS = 8 * 3600 * 1000

# Text format of every business time in the feed and the snapshots.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# End date of an open (current) version in a type-2 dimension.
OPEN_END_DATE = "9999-12-31"

# Report horizons in days: a horizon n covers [D-n+1, D].
HORIZONS = (1, 7, 30)
TRAILING_HORIZONS = (7, 30)

# Days of feed a status move may look back to find the order lines it refers to.
LINE_LOOKBACK_DAYS = 1

# Days a row may arrive after the business day it belongs to.
LATE_DAYS = 2

# Change-feed row types.
BOOTSTRAP_INSERT = "bootstrap-insert"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
LOADED_TYPES = (BOOTSTRAP_INSERT, INSERT, UPDATE, DELETE)
INSERT_TYPES = (BOOTSTRAP_INSERT, INSERT)

# Code-dictionary families (base_dic.parent_code).
DIC_PAYMENT_TYPE = "11"
DIC_REVIEW_GRADE = "12"
DIC_REFUND_REASON = "13"
DIC_REFUND_TYPE = "15"
DIC_SOURCE_TYPE = "24"
DIC_ACTIVITY_TYPE = "31"
DIC_COUPON_TYPE = "32"
DIC_COUPON_SCOPE = "33"

# Status codes.
ORDER_CANCELLED = "1003"
ORDER_REFUND_REQUESTED = "1005"
ORDER_REFUNDED = "1006"
PAYMENT_SUCCEEDED = "1602"
REFUND_COMPLETED = "0705"

# Promotion and coupon types that have an offer text.
ACTIVITY_SPEND_SAVE = "3101"
ACTIVITY_MULTI_BUY = "3102"
ACTIVITY_FLAT_DISCOUNT = "3103"
COUPON_SPEND_SAVE = "3201"
COUPON_MULTI_BUY = "3202"
COUPON_CASH_OFF = "3203"

# Page ids with a business meaning.
PAGE_HOME = "home"
PAGE_PRODUCT = "good_detail"
PAGE_REGISTER = "register"

# Money type of every amount and rate.
MONEY = "decimal(16,2)"


def parse_day(day: str | _dt.date) -> _dt.date:
    """Return a business day as a ``date``; accepts ``yyyy-MM-dd`` text."""
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(day)


def shift(day: str | _dt.date, days: int) -> str:
    """``day`` moved by ``days`` (negative goes back), as ``yyyy-MM-dd`` text.

    Date bounds are computed on the Python side so that Spark receives
    literals, which reach the partition filters of a day-partitioned scan.
    """
    return (parse_day(day) + _dt.timedelta(days=days)).isoformat()


def horizon_start(day: str | _dt.date, n: int) -> str:
    """First day of the ``n``-day horizon ending on ``day``."""
    return shift(day, -(n - 1))


def days_between(first: str, last: str) -> list[str]:
    """All days from ``first`` to ``last`` inclusive, in order."""
    a, b = parse_day(first), parse_day(last)
    return [(a + _dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]
