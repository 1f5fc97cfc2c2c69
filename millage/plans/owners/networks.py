"""Owner mismatches between the assessment roll and the lot file, and the owner networks derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.keys import normalize_key
from millage.operators.components import with_component
from millage.operators.joins import lookup_join
from millage.plans.billing.parcels import filter_billed_roll
from millage.plans.owners.holdings import with_owner_name
from millage.sources.scratch import checkpoint
from millage.sources.tables import read_tables


def find_owner_mismatches(roll: DataFrame, lots: DataFrame) -> DataFrame:
    """Return parcels whose owner is known in both sources but differs, once per owner name on the roll."""
    roll_owners = _select_parcel_owners(roll, "parid", "owner").toDF(
        "BoroughBlockLot", "roll_owner"
    )
    lot_owners = (
        _select_parcel_owners(lots, "bbl", "ownername")
        .toDF("BoroughBlockLot", "lot_owner")
        .distinct()
    )
    return (
        lookup_join(roll_owners, lot_owners, "BoroughBlockLot", "inner")
        .filter("roll_owner <> lot_owner")
        .distinct()
    )


def find_owner_networks(roll: DataFrame, lots: DataFrame) -> DataFrame:
    """Assign each owner name to a network: a connected component of names linked by shared parcels."""
    combined = _select_parcel_owners(roll, "parid", "owner").union(
        _select_parcel_owners(lots, "bbl", "ownername")
    )
    parcel_owners = checkpoint(combined.distinct())
    # Linking each name to its parcel's minimum name gives the same components as linking all pairs.
    min_names = parcel_owners.groupBy("parcel").agg(
        F.expr("min(owner_name) AS first_name")
    )
    edges = checkpoint(
        lookup_join(parcel_owners, min_names, "parcel")
        .groupBy("owner_name", "first_name")
        .agg(F.expr("count_if(owner_name = first_name) AS parcels"))
    )
    owners = edges.groupBy("owner_name").agg(F.expr("sum(parcels) AS parcels"))
    members = with_component(
        owners, "owner_name", edges.select("owner_name", "first_name")
    )
    networks = members.groupBy("component").agg(
        F.expr("min(owner_name) AS network_id"),
        F.expr("count(*) AS network_names"),
        F.expr("sum(parcels) AS network_parcels"),
    )
    return lookup_join(members.drop("parcels"), networks, "component").drop("component")


def owner_mismatches(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Find parcels where the owner shown on the map would differ from the owner on the roll."""
    assessments, lots = read_tables(spark, data_dir, "assessments", "lots")
    return find_owner_mismatches(filter_billed_roll(assessments, config), lots)


def owner_networks(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Group owner names linked by shared parcels to identify affiliated companies."""
    assessments, lots = read_tables(spark, data_dir, "assessments", "lots")
    return find_owner_networks(filter_billed_roll(assessments, config), lots)


def _select_parcel_owners(df: DataFrame, key_col: str, owner_col: str) -> DataFrame:
    return with_owner_name(df, owner_col).select(
        normalize_key(key_col).alias("parcel"), "owner_name"
    )
