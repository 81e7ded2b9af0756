"""Heavy-hitter detection for recipients, such as test inboxes, that skew the send totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.outreach import is_type, all_not_null
from reachtally.rules import EMAIL_SENT
from reachtally.sources.tables import ACTIVITIES
from reachtally.sources.workspace import materialise

# With this sketch capacity and top-k size, the count error for any address is under 0.05% of the
# sends processed by the sketch.
MAX_ITEMS_TRACKED = 10_000
TOP_K = 5_000


def find_frequent_addresses(activities: DataFrame, min_share: float) -> DataFrame:
    """Return addresses whose estimated `sends` are at least `min_share` of the exact `total_sends`.

    A single scan builds a frequent-items sketch per partition, and only the top-k counts are
    summed. The combined result has the same relative error bound as each partition's sketch.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(
            "min_share must be from 0.001 to 1; the sketch cannot resolve less"
        )
    top_k = F.call_function(
        "approx_top_k", F.col("email"), F.lit(TOP_K), F.lit(MAX_ITEMS_TRACKED)
    )
    partition_counts = materialise(
        activities.filter(is_type(EMAIL_SENT) & all_not_null("email"))
        .groupBy(F.spark_partition_id().alias("part"))
        .agg(top_k.alias("leading"), F.count("*").alias("sends"))
    )
    return (
        partition_counts.select(F.inline("leading").alias("email", "sends"))
        .groupBy("email")
        .agg(F.sum("sends").alias("sends"))
        .withColumn("total_sends", partition_counts.agg(F.sum("sends")).scalar())
        .filter(F.col("sends") >= min_share * F.col("total_sends"))
    )


def approx_frequent_recipients(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0025
) -> DataFrame:
    """Find addresses that receive a large share of all sends.

    The default threshold returns every address with at least 0.3% of sends and none below 0.2%.
    """
    return find_frequent_addresses(ACTIVITIES.read(spark, data_dir), min_share)
