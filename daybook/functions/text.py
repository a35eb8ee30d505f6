"""Text functions: offer descriptions, pseudonymisation and canonical map text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook import config as C

# Offer templates, in the shop's language: "spend {amount} save {amount}",
# "buy {n} items at {x} tenths of the price", "{x} tenths of the price" and
# "{amount} off".  The pieces are joined around the numbers below.
SPEND = "满"          # "spend ... (yuan)"
SAVE = "元减"         # "yuan, save ..."
YUAN = "元"           # "yuan"
ITEMS_AT = "件打"     # "items, at ..."
DISCOUNT = "打"       # "at ..."
TENTHS = "折"         # "... tenths of the price"
CASH_OFF = "减"       # "... off"


def _money_text(value: Column) -> Column:
    """A decimal printed with exactly two places, e.g. 100.00 and 8.50."""
    return value.cast("decimal(38,2)").cast("string")


def _tenths_text(discount: Column) -> Column:
    """``10 * (1 - discount)`` printed with two places: 0.15 off is 8.50."""
    return _money_text(F.lit(10) * (F.lit(1) - discount.cast(C.MONEY)))


def _int_text(value: Column) -> Column:
    return value.cast("bigint").cast("string")


def _offer_text(
    type_code: Column,
    spend_save: str,
    multi_buy: str,
    third: str,
    third_text: Column,
    condition_amount: Column,
    condition_num: Column,
    benefit_amount: Column,
    benefit_discount: Column,
) -> Column:
    # F.concat is NULL as soon as one part is NULL, which is the rule for a missing value.
    return (
        F.when(
            type_code == spend_save,
            F.concat(F.lit(SPEND), _money_text(condition_amount), F.lit(SAVE),
                     _money_text(benefit_amount), F.lit(YUAN)),
        )
        .when(
            type_code == multi_buy,
            F.concat(F.lit(SPEND), _int_text(condition_num), F.lit(ITEMS_AT),
                     _tenths_text(benefit_discount), F.lit(TENTHS)),
        )
        .when(type_code == third, third_text)
    )


def coupon_offer_text(type_code, condition_amount, condition_num, benefit_amount, benefit_discount) -> Column:
    """Readable coupon offer: spend-and-save, multi-buy discount or cash off; other types NULL."""
    return _offer_text(
        type_code, C.COUPON_SPEND_SAVE, C.COUPON_MULTI_BUY, C.COUPON_CASH_OFF,
        F.concat(F.lit(CASH_OFF), _money_text(benefit_amount), F.lit(YUAN)),
        condition_amount, condition_num, benefit_amount, benefit_discount,
    )


def activity_offer_text(type_code, condition_amount, condition_num, benefit_amount, benefit_discount) -> Column:
    """Readable promotion rule: spend-and-save, multi-buy discount or flat discount."""
    return _offer_text(
        type_code, C.ACTIVITY_SPEND_SAVE, C.ACTIVITY_MULTI_BUY, C.ACTIVITY_FLAT_DISCOUNT,
        F.concat(F.lit(DISCOUNT), _tenths_text(benefit_discount), F.lit(TENTHS)),
        condition_amount, condition_num, benefit_amount, benefit_discount,
    )


def mask(value: Column | str) -> Column:
    """Lower-case hex MD5 of the exact UTF-8 text; NULL stays NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return F.md5(v.cast("binary"))


def key_value_text(m: Column | str) -> Column:
    """A map as ``k=v`` pairs sorted by key and joined with ``;`` (NULL values as empty text).

    Used as the last, content-based tie-break between changes of one key.
    """
    col = F.col(m) if isinstance(m, str) else m
    entries = F.sort_array(F.map_entries(col))
    return F.array_join(
        F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("")))),
        ";",
    )
