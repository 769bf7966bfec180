"""Find connected components of people who share documents, companies or assets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from cotejo.catalog import PERSON
from cotejo.operators.components import link_by_shared_item, with_component
from cotejo.operators.groups import count_rows_by_key, union_by_name
from cotejo.operators.joins import flag_listed, skew_join, drop_null_keys
from cotejo.plans.holdings import get_asset_records
from cotejo.sources.delivery import StoredDelivery


def find_identity_components(identities: DataFrame) -> DataFrame:
    """Find connected components of person IDs sharing a tax ID or a document type and number."""
    identifiers = union_by_name(
        identities.selectExpr(PERSON, "'tax id' AS kind", "cuit AS number"),
        identities.selectExpr(
            PERSON, "concat('document ', tdoc) AS kind", "ndoc AS number"
        ),
    )
    return link_by_shared_item(
        identifiers.where("number > 0"), PERSON, ["kind", "number"]
    )


def cluster_identities(delivery: StoredDelivery) -> DataFrame:
    """Return each identified person with their cluster's ID, size and property record count."""
    counts = count_rows_by_key(
        {"n_identities": delivery.identities, "n_properties": delivery.properties},
        [PERSON],
    )
    people = with_component(
        counts.where("n_identities > 0"),
        PERSON,
        find_identity_components(delivery.identities),
    )
    clusters = people.groupBy("component").agg(
        F.min(PERSON).alias("cluster_id"),
        count("*").alias("cluster_size"),
        F.sum("n_properties").alias("n_property_rows"),
    )
    return skew_join(people.select(PERSON, "component"), clusters, ["component"]).drop(
        "component"
    )


def find_partner_networks(delivery: StoredDelivery) -> DataFrame:
    """Return each company partner with the size of their network, linked by shared companies."""
    edges = (
        drop_null_keys(delivery.company_ties, PERSON)
        .selectExpr(PERSON, "regexp_replace(cuit_soc, '[^0-9]', '') AS company")
        .where("length(company) = 11")
    )
    components = link_by_shared_item(edges, PERSON, ["company"])
    partners = with_component(edges.select(PERSON).distinct(), PERSON, components)
    # All partners of a company share a component, so any of them can serve as its join key.
    companies = edges.groupBy("company").agg(F.min(PERSON).alias(PERSON))
    networks = (
        union_by_name(
            flag_listed(partners, delivery.roster, [PERSON], "is_member"),
            with_component(companies, PERSON, components),
        )
        .groupBy("component")
        .agg(
            F.min(PERSON).alias("network_id"),
            count("is_member").alias("n_people"),
            count("company").alias("n_companies"),
            count_if("is_member").alias("n_members"),
        )
    )
    return skew_join(partners, networks, ["component"]).drop("component")


def find_joint_owner_groups(delivery: StoredDelivery) -> DataFrame:
    """Group people linked by a shared parcel or vehicle title and count all of each group's assets.

    Owning the same plate from different start dates is a resale and does not link the owners.
    """
    assets = get_asset_records(delivery)
    linkable_assets = assets.where(
        "parcel IS NOT NULL OR (plate IS NOT NULL AND owned_from IS NOT NULL)"
    )
    components = link_by_shared_item(
        linkable_assets.selectExpr(
            PERSON, "struct(parcel, plate, owned_from) AS title"
        ),
        PERSON,
        ["title"],
    )
    return (
        skew_join(assets, components.withColumnRenamed("node", PERSON), [PERSON])
        .groupBy("component")
        .agg(
            F.min(PERSON).alias("group_id"),
            count_distinct(PERSON).alias("n_people"),
            count_distinct("plate").alias("n_plates"),
            count_distinct("parcel").alias("n_parcels"),
        )
        .drop("component")
    )


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster IDs that refer to the same person and count their combined property records."""
    return cluster_identities(StoredDelivery(spark, folder))


def company_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Report networks of people connected through companies, with roster member counts."""
    return find_partner_networks(StoredDelivery(spark, folder))


def co_ownership_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Count vehicles and parcels per co-owner group to expose assets spread across owners."""
    return find_joint_owner_groups(StoredDelivery(spark, folder))
