"""Column-level building blocks: strict parsing, region codes, CSV text."""

from silverline.functions.csvtext import file_lines, split_fields
from silverline.functions.parsing import (
    empty_to_null,
    parse_amount,
    parse_iso_date,
    parse_long,
    trim_spaces,
    utc_date,
    whole_seconds_between,
)
from silverline.functions.region import derive_region, region_of

__all__ = [
    "derive_region",
    "empty_to_null",
    "file_lines",
    "parse_amount",
    "parse_iso_date",
    "parse_long",
    "region_of",
    "split_fields",
    "trim_spaces",
    "utc_date",
    "whole_seconds_between",
]
