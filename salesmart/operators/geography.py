"""Resolving an entity (person or store) to its addresses and their geography."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def address_geography(entity_address: DataFrame, state_province: DataFrame) -> DataFrame:
    """entity_id with city, postal_code, state_province and country_region, one row per address row.

    Addresses whose state is unknown drop out.  state_province is a fixed-size
    table and should come broadcast-hinted.
    """
    states = state_province.select(
        "state_province_id",
        F.col("name").alias("state_province"),
        F.col("country_name").alias("country_region"),
    )
    return (entity_address.select("entity_id", "city", "state_province_id", "postal_code")
            .join(states, "state_province_id")
            .select("entity_id", "city", "state_province", "country_region", "postal_code"))


def attach_geography(df: DataFrame, entity_col: str, entity_address: DataFrame,
                     state_province: DataFrame) -> DataFrame:
    """Inner join of `df` to the address rows of `entity_col`: one output row per address."""
    geo = address_geography(entity_address, state_province).withColumnRenamed("entity_id", "_geo_entity")
    return df.join(geo, F.col(entity_col) == F.col("_geo_entity")).drop("_geo_entity")
