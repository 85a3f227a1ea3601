"""The markets requested by a run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, posexplode

# Country codes of the 48 European markets that a run covers by default.
EUROPEAN_MARKETS = """
    AD AL AM AT AZ BA BE BG BY CH CY CZ DE DK EE ES FI FR GB GE GR HR HU IE
    IS IT LI LT LU LV MC MD ME MK MT NL NO PL PT RO RS SE SI SK SM TR UA XK
""".split()


def build_market_table(
    spark: SparkSession, codes: Sequence[str] = EUROPEAN_MARKETS
) -> DataFrame:
    """Build a (`market`, `market_pos`) table from the deduplicated codes, preserving their order."""
    exploded_codes = posexplode(lit(list(dict.fromkeys(codes)))).alias(
        "market_pos", "market"
    )
    return spark.range(1).select(exploded_codes).select("market", "market_pos")


def market_codes_array(markets_df: DataFrame) -> Column:
    """Collect the market codes into one array. They are a few dozen configured values and never grow with the data."""
    return markets_df.agg(collect_set("market")).scalar()
