"""Lookups against small reference tables (code dictionary, provinces)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dictionary_family(dic: DataFrame, family: str) -> DataFrame:
    """``dic_code, dic_name`` of one code family (rows whose ``parent_code`` is ``family``)."""
    return dic.where(F.col("parent_code") == family).select("dic_code", "dic_name")


def decode(df: DataFrame, code: str, dic: DataFrame, family: str, name: str) -> DataFrame:
    """Add ``name``: the dictionary name of ``code`` within ``family``; unknown codes give NULL.

    ``dic_code`` is unique, so the left join never multiplies rows.  The family
    is a handful of rows; the planner broadcasts it by its size estimate.
    """
    names = dictionary_family(dic, family).withColumnRenamed("dic_code", f"_{name}_code").withColumnRenamed(
        "dic_name", name
    )
    return df.join(names, F.col(code) == F.col(f"_{name}_code"), "left").drop(f"_{name}_code")


def province_by_area(df: DataFrame, area: Column, province: DataFrame, alias: str = "province_id") -> DataFrame:
    """Add ``province_id``: the province whose ``area_code`` equals ``area``, else NULL.

    Several provinces could in principle share an area code; the smallest id
    is taken so that a record never multiplies.
    """
    areas = province.where(F.col("area_code").isNotNull()).groupBy(F.col("area_code").alias("_area")).agg(
        F.min("id").alias(alias)
    )
    return df.join(areas, area == F.col("_area"), "left").drop("_area")
