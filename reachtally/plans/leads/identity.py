"""Identity resolution for email addresses, so an address change does not create a new lead."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.outreach import is_type, normalised_address, all_not_null
from reachtally.operators.components import connected_components
from reachtally.operators.joins import lookup_join
from reachtally.rules import EMAIL_SENT
from reachtally.sources.tables import ACTIVITIES
from reachtally.sources.workspace import materialise


def group_addresses(activities: DataFrame) -> DataFrame:
    """Return each normalised address with its group's minimum address, size and first send time.

    Addresses are linked if they share an enrolment (`leadid`), and each group is a connected
    component. Linking every address to its enrolment's minimum address connects them without
    generating all pairwise edges.
    """
    address_enrolments = materialise(
        activities.filter(all_not_null("email"))
        .groupBy(normalised_address().alias("address"), "leadid")
        .agg(F.min(F.when(is_type(EMAIL_SENT), F.col("createdat"))).alias("first_sent"))
    ).filter(all_not_null("address"))
    enrolled = address_enrolments.filter(all_not_null("leadid"))
    hubs = (
        enrolled.groupBy("leadid")
        .agg(F.min("address").alias("hub"), F.count("*").alias("addresses"))
        .filter(F.col("addresses") > 1)
    )
    components = connected_components(
        lookup_join(enrolled, hubs, ["leadid"]).select("address", "hub")
    )

    addresses = materialise(
        address_enrolments.groupBy("address")
        .agg(F.min("first_sent").alias("first_sent"))
        .join(components.withColumnRenamed("node", "address"), "address", "left")
        .withColumn("component", F.coalesce("component", "address"))
    )
    groups = addresses.groupBy("component").agg(
        F.min("address").alias("group_address"),
        F.count("*").alias("group_size"),
        F.min("first_sent").alias("group_first_sent"),
    )
    return lookup_join(addresses, groups, ["component"]).drop("component", "first_sent")


def lead_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses linked by shared enrolments into a single identity."""
    return group_addresses(ACTIVITIES.read(spark, data_dir))
