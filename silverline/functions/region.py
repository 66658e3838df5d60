"""City to region code mapping.

Matching is exact: case and surrounding spaces matter, so ``' Oslo '`` and
``'oslo'`` map to the default. The mapping is a parameter; the default is the
Norwegian one the quality rules and reports are written against.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cities that map to region code NO, exactly as written.
NORWEGIAN_CITIES = ("Oslo", "Bergen", "Trondheim")
DEFAULT_REGIONS: Mapping[str, Sequence[str]] = {"NO": NORWEGIAN_CITIES}
UNKNOWN_REGION = "UNKNOWN"


def region_of(city: str | Column, regions: Mapping[str, Sequence[str]] = DEFAULT_REGIONS,
              default: str = UNKNOWN_REGION) -> Column:
    """Region code for a city column; NULL and unlisted cities get ``default``."""
    c = F.col(city) if isinstance(city, str) else city
    expr = None
    for code, cities in regions.items():
        cond = c.isin(*cities)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def derive_region(df: DataFrame, city_col: str = "city",
                  regions: Mapping[str, Sequence[str]] = DEFAULT_REGIONS,
                  default: str = UNKNOWN_REGION) -> DataFrame:
    """Add (or overwrite) ``region`` from ``city_col``; other columns pass through."""
    return df.withColumn("region", region_of(city_col, regions, default))
