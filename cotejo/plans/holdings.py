"""Asset ownership reports: vehicles, properties, boats and aircraft."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, lit

from cotejo.catalog import PERSON
from cotejo.functions.text import plate
from cotejo.functions.values import as_date, as_number
from cotejo.operators.columns import select_once
from cotejo.operators.groups import count_rows_by_key, sort_by_key, union_by_name
from cotejo.operators.joins import flag_listed, skew_join, drop_null_keys
from cotejo.rules import CURRENT_LIMITS, Limits
from cotejo.sources.delivery import Delivery, StoredDelivery
from cotejo.sources.packages import read_stored_packages


def exceeds_vehicle_limit(
    identity_count_col: str, vehicle_count_col: str, limit: int
) -> Column:
    """Apply the official vehicle rule, which counts each vehicle once per owner identity record.

    The product is computed as a double because it can overflow 64 bits for a placeholder id.
    """
    return expr(f"double({identity_count_col}) * {vehicle_count_col}") > limit


def _get_owner_records(owners: DataFrame, delivery: Delivery, table: str) -> DataFrame:
    records = skew_join(delivery.numbered(table), owners, delivery.person, "left_semi")
    return sort_by_key(records, delivery.person)


def owners_over_vehicle_limit(
    delivery: Delivery,
    limit: int = CURRENT_LIMITS.vehicles,
    *,
    count_unplated: bool = False,
) -> DataFrame:
    """Return identified people with more than ``limit`` vehicles.

    Records without a plate are counted only if ``count_unplated`` is set.
    """
    vehicles = (
        delivery.vehicles
        if count_unplated
        else drop_null_keys(delivery.vehicles, "dominio")
    )
    tables = {"n_identities": delivery.identities, "n_vehicles": vehicles}
    return count_rows_by_key(tables, delivery.person).where(
        exceeds_vehicle_limit(*tables, limit)
    )


def vehicles_over_limit(
    delivery: Delivery,
    limit: int = CURRENT_LIMITS.vehicles,
    *,
    count_unplated: bool = False,
) -> DataFrame:
    """Return all vehicle records, plated or not, of owners over the limit, sorted by person."""
    owners = owners_over_vehicle_limit(delivery, limit, count_unplated=count_unplated)
    return _get_owner_records(owners, delivery, "PADRON_AUTOMOTORES")


def owners_over_property_limit(
    delivery: Delivery, limit: int = CURRENT_LIMITS.properties
) -> DataFrame:
    """Return people with more than ``limit`` property records, with the count in ``n_records``."""
    counts = count_rows_by_key({"n_records": delivery.properties}, delivery.person)
    return counts.where(col("n_records") > limit)


def properties_over_limit(
    delivery: Delivery, limit: int = CURRENT_LIMITS.properties
) -> DataFrame:
    """Return all property records of owners with more than ``limit``, sorted by person."""
    return _get_owner_records(
        owners_over_property_limit(delivery, limit), delivery, "INMUEBLES"
    )


def get_asset_records(delivery: Delivery) -> DataFrame:
    """Union vehicle and property records, keeping their asset identifiers.

    ``plate`` and ``parcel`` are null where a record does not identify one, and ``owned_from`` is
    the start date of a vehicle title.
    """
    parcel_expr = "if(provincia IS NULL OR partida IS NULL, NULL, struct(provincia, partida)) AS parcel"
    vehicles = delivery.vehicles.select(
        *delivery.person,
        lit(True).alias("is_vehicle"),
        plate().alias("plate"),
        as_date("fecha_titu_desde").alias("owned_from"),
    )
    properties = delivery.properties.selectExpr(
        *delivery.person, "false AS is_vehicle", parcel_expr
    )
    return drop_null_keys(union_by_name(vehicles, properties), PERSON)


def count_assets(delivery: Delivery, limits: Limits = CURRENT_LIMITS) -> DataFrame:
    """Count vehicle and property records, distinct plates and distinct parcels per owner."""
    return (
        get_asset_records(delivery)
        .groupBy(*delivery.person, "is_vehicle", "plate", "parcel")
        .agg(count("*").alias("n"))
        .groupBy(*delivery.person)
        .agg(
            expr("sum(if(is_vehicle, n, 0)) AS n_vehicle_rows"),
            count("plate").alias("n_plates"),
            expr("sum(if(is_vehicle, 0, n)) AS n_property_rows"),
            count("parcel").alias("n_parcels"),
        )
        .withColumn(
            "over_limit",
            (col("n_plates") > limits.vehicles)
            | (col("n_parcels") > limits.properties),
        )
    )


def build_title_history(vehicles: DataFrame) -> DataFrame:
    """Return the distinct titles of each plate, with their transfer date and owner count."""
    title_keys = ["plate", "owned_from"]
    parsed_vehicles = select_once(
        vehicles, PERSON, plate=plate(), owned_from=as_date("fecha_titu_desde")
    )
    owners = parsed_vehicles.select("plate", PERSON, "owned_from").dropna().distinct()
    # The window input has one row per date, so a placeholder plate with many owners cannot skew it.
    date_window = Window.partitionBy("plate").orderBy("owned_from")
    titles = (
        owners.groupBy(*title_keys)
        .agg(count("*").alias("n_owners"))
        .select(
            *title_keys,
            lead("owned_from").over(date_window).alias("owned_until"),
            "n_owners",
        )
    )
    return skew_join(owners, titles, title_keys)


def summarize_craft_owners(delivery: Delivery) -> DataFrame:
    """Return boat and aircraft counts and the maximum valuation per owner."""
    person_keys = delivery.person
    craft = union_by_name(
        delivery.table("EMBARCACIONES").selectExpr(
            *person_keys, "matricula AS boat", "valuacion"
        ),
        delivery.table("AERONAVES").selectExpr(
            *person_keys, "matricula AS aircraft", "valuacion"
        ),
    )
    owners = (
        drop_null_keys(craft, PERSON)
        .groupBy(*person_keys, "boat", "aircraft")
        .agg(F.max(as_number("valuacion")).alias("valuation"))
        .groupBy(*person_keys)
        .agg(
            count("boat").alias("n_boats"),
            count("aircraft").alias("n_aircraft"),
            F.max("valuation").alias("max_valuation"),
        )
    )
    return flag_listed(owners, delivery.roster, person_keys, "on_roster")


def multi_vehicle_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vehicle records of identified people with more than two plates."""
    return vehicles_over_limit(StoredDelivery(spark, folder))


def multi_vehicle_owners_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return vehicle records of identified people with more than two vehicles, plated or not."""
    return vehicles_over_limit(StoredDelivery(spark, folder), count_unplated=True)


def multi_property_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the property records of people with more than one such record."""
    return properties_over_limit(StoredDelivery(spark, folder))


def distinct_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct vehicles and parcels per owner to separate real violations from duplicates."""
    return count_assets(StoredDelivery(spark, folder))


def vehicle_title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vehicle's ownership history, showing which titles have been transferred."""
    return build_title_history(StoredDelivery(spark, folder).vehicles)


def boat_and_aircraft_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Return boat and aircraft owners in each archive. No eligibility rule covers these assets."""
    packages = read_stored_packages(
        spark, folder, ["B00", "EMBARCACIONES", "AERONAVES"]
    )
    return summarize_craft_owners(packages.staged())
