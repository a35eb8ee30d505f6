"""Scalar column functions shared by every layer (all JVM-side built-ins)."""

from daybook.functions.numbers import ratio_half_up
from daybook.functions.text import activity_offer_text, coupon_offer_text, key_value_text, mask
from daybook.functions.time import business_time, parse_business_time, seconds_to_business_time

__all__ = [
    "activity_offer_text",
    "business_time",
    "coupon_offer_text",
    "key_value_text",
    "mask",
    "parse_business_time",
    "ratio_half_up",
    "seconds_to_business_time",
]
