"""Validation of ad ids as they come from the search service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid id is a decimal integer with an optional sign, outer white space allowed.
_DECIMAL_ID = r"^\s*([+-]?[0-9]+)\s*$"


def parse_job_id(raw: Column) -> Column:
    """The id's bigint value, or null when it is missing, not decimal or out of range."""
    digits = F.regexp_extract(raw, _DECIMAL_ID, 1)
    return F.when(raw.rlike(_DECIMAL_ID), digits.try_cast("bigint"))


def reject_reason(hit: Column, raw_id: Column) -> Column:
    """Why a hit cannot become an ad: ``null_hit``, ``missing_id``, ``bad_id``; null when valid."""
    return (
        F.when(hit.isNull(), F.lit("null_hit"))
        .when(raw_id.isNull() | (F.regexp_replace(raw_id, r"\s", "") == ""), F.lit("missing_id"))
        .when(parse_job_id(raw_id).isNull(), F.lit("bad_id"))
    )
