"""Reports on members' declared home addresses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    get,
    lit,
    regexp_replace,
)

from cotejo.catalog import PERSON
from cotejo.functions.text import fold
from cotejo.functions.values import as_integer
from cotejo.operators.columns import select_once
from cotejo.operators.groups import count_rows_by_key, keep_first
from cotejo.operators.joins import expanded_join, listed_in, drop_null_keys
from cotejo.sources.delivery import StoredDelivery

# Street type prefixes, which sources may spell out, abbreviate or omit.
_STREET_TYPES = "AV|AVDA|AVENIDA|BV|BOULEVARD|CALLE|CAMINO|PASAJE|PJE"

# Address fields that must be equal at each match level, from strongest to weakest.
MATCH_LEVELS = {
    "dwelling": ("street", "number", "town", "floor", "flat"),
    "building": ("street", "number", "town"),
    "building_by_postcode": ("street", "number", "postcode"),
    "street_and_number": ("street", "number"),
    "number_and_town": ("number", "town"),
}

# These weaker levels apply only when the field they omit is null in the land registry.
_FALLBACK_WHEN_MISSING = {"street_and_number": "town", "number_and_town": "street"}


def find_shared_addresses(roster: DataFrame, min_members: int = 3) -> DataFrame:
    """Return the buildings that at least ``min_members`` members declare as their home."""
    address_cols = ("provincia", "localidad", "calle", "numero")
    addresses = select_once(
        roster,
        PERSON,
        provincia=fold("prov_orig"),
        localidad=fold("localidad"),
        calle=fold("calle"),
        numero=as_integer("numero"),
        surname=fold("apellido_orig"),
    )
    return (
        drop_null_keys(addresses, PERSON, *address_cols)
        .groupBy(*address_cols)
        .agg(
            count_distinct(PERSON).alias("n_members"),
            count_distinct("surname").alias("n_surnames"),
        )
        .where(col("n_members") >= min_members)
    )


def _normalize_addresses(
    df: DataFrame,
    id_cols: Sequence[str],
    street: str,
    number: str,
    flat: str,
    postcode: str,
) -> DataFrame:
    """Select ``id_cols`` and the address fields, normalized for matching."""
    return select_once(
        drop_null_keys(df, PERSON),
        *id_cols,
        street=regexp_replace(fold(street), f"^({_STREET_TYPES}) ", ""),
        number=as_integer(number).cast("string"),
        town=fold("localidad"),
        postcode=fold(postcode),
        floor=coalesce(fold("piso"), lit("")),
        flat=coalesce(fold(flat), lit("")),
    )


def _build_match_keys(
    addresses: DataFrame,
    id_cols: Sequence[str],
    fallback_when_missing: Mapping[str, str],
) -> DataFrame:
    """Emit a ``level`` and join ``key`` for each match level whose fields are all non-null."""
    key_exprs = {
        level: " || '|' || ".join(fields) for level, fields in MATCH_LEVELS.items()
    }
    for level, field in fallback_when_missing.items():
        key_exprs[level] = f"if({field} IS NULL, {key_exprs[level]}, NULL)"
    explode_sql = f"posexplode(array({', '.join(key_exprs.values())})) AS (level, key)"
    return drop_null_keys(addresses.selectExpr(*id_cols, explode_sql), "key")


def match_home_properties(delivery: StoredDelivery) -> DataFrame:
    """For each member who owns property, find the parcel that best matches a declared address.

    ``match_level`` gives the type of match, or ``none`` if the member appears to live elsewhere. A
    street or number missing from the land registry falls back to the property's fiscal address.
    Addresses are equi-joined on match keys to avoid cross joining a member's forms and properties.
    """
    join_key = [PERSON, "level", "key"]
    parcel_cols = ["provincia", "partida", "matricula"]
    tiebreak_sql = "isnull(partida), " + ", ".join(parcel_cols)
    fiscal_part_sql = (
        r"nullif(regexp_extract(domicilio_fiscal, r'^(.*\S) +([0-9]+)\b', {}), '')"
    )
    owner_roster = listed_in(delivery.roster, delivery.properties, [PERSON])
    addresses = _normalize_addresses(
        owner_roster, [PERSON], "calle", "numero", "depto", "cod_post"
    )
    parcels = _normalize_addresses(
        delivery.properties,
        [PERSON, *parcel_cols],
        f"coalesce(calle, {fiscal_part_sql.format(1)})",
        f"coalesce(numero, {fiscal_part_sql.format(2)})",
        "apartamento",
        "cod_postal",
    )
    declared_keys = _build_match_keys(addresses, [PERSON], {})
    registry_keys = _build_match_keys(
        parcels, [PERSON, *parcel_cols], _FALLBACK_WHEN_MISSING
    )
    matches = expanded_join(registry_keys, declared_keys.distinct(), join_key)
    best_matches = keep_first(
        matches.drop("key"), [PERSON], f"struct(level, {tiebreak_sql})"
    )
    owners = count_rows_by_key(
        {"n_forms": delivery.roster, "n_property_rows": delivery.properties}, [PERSON]
    ).where("n_forms > 0 AND n_property_rows > 0")
    match_level = coalesce(get(lit(list(MATCH_LEVELS)), "level"), lit("none"))
    return owners.join(best_matches, PERSON, "left").select(
        PERSON, "n_property_rows", match_level.alias("match_level"), *parcel_cols
    )


def shared_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Report home addresses declared by three or more members."""
    return find_shared_addresses(StoredDelivery(spark, folder).roster)


def home_property_match(spark: SparkSession, folder: str) -> DataFrame:
    """Report which of each member's registered properties matches their declared home address."""
    return match_home_properties(StoredDelivery(spark, folder))
