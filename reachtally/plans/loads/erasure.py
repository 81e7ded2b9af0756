"""Erase the addresses and message text of unsubscribed leads without changing any metric.

Every address is tokenised with a keyed hash, which reports use to count leads in the redacted copy.
Leads are also linked by keyed hashes, so no intermediate result contains a plaintext address.
"""

import hashlib
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.outreach import is_type, normalised_address, all_not_null
from reachtally.operators.components import connected_components
from reachtally.operators.joins import lookup_join, bloom_lookup_join
from reachtally.rules import EMAIL_UNSUBSCRIBED
from reachtally.sources.stored_table import get_job_table
from reachtally.sources.tables import ACTIVITIES, with_partition_dates
from reachtally.sources.workspace import materialise

# SHA-256 block size and the HMAC inner and outer pad bytes (RFC 2104).
_BLOCK_BYTES = 64
_HMAC_PADS = {"inner": 0x36, "outer": 0x5C}
_OUTPUT_COLUMNS = (
    "activity_id",
    "createdat",
    "type",
    "email",
    "campaignname",
    "leadid",
    "detail",
)


class HmacTokenizer:
    """HMAC-SHA-256 tokenizer. The key is passed to tasks as data to keep it out of logged plans."""

    def __init__(self, spark: SparkSession, secret: str) -> None:
        if not secret:
            raise ValueError("the secret must not be empty")
        key = secret.encode()
        key = hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key
        key_block = key.ljust(_BLOCK_BYTES, b"\0")
        padded_keys = [
            bytes(byte ^ pad for byte in key_block) for pad in _HMAC_PADS.values()
        ]
        self._keys = spark.createDataFrame([padded_keys], list(_HMAC_PADS)).coalesce(1)

    def of(self, text: Column) -> Column:
        """Return the hex-encoded HMAC of `text`, or null for null input."""
        inner_key, outer_key = (self._keys.select(name).scalar() for name in _HMAC_PADS)
        inner_digest = F.unhex(F.sha2(F.concat(inner_key, text.cast("binary")), 256))
        return F.sha2(F.concat(outer_key, inner_digest), 256)


def erase_opted_out(
    activities: DataFrame,
    tokenizer: HmacTokenizer,
    apply_layout: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add `lead_token` to the activities and null out `email` and `detail` on `erased` rows.

    A row is erased if it is an unsubscribe event, or is transitively linked to one through shared
    enrolments and normalised addresses.

    Tokens are larger than the rest of a typical row, so do any shuffle or sort in `apply_layout`.
    It receives the redacted rows at a point where only the erased ones have a token.
    """
    address_token = tokenizer.of(normalised_address())
    lead_token = tokenizer.of(F.col("email"))
    # Key each row by its enrolment id, which is shorter, falling back to its address token.
    contact_key = F.coalesce(F.col("leadid").cast("string"), address_token).alias(
        "contact"
    )
    contacts = materialise(
        activities.groupBy("email", "leadid")
        .agg(F.bool_or(is_type(EMAIL_UNSUBSCRIBED)).alias("opted_out"))
        .select(contact_key, F.unhex(address_token).alias("address"), "opted_out")
        .filter(all_not_null("contact"))
    )
    erasure_keys = _find_contacts_linked_to_opt_outs(contacts).withColumn(
        "reached", F.lit(True)
    )
    is_erased = F.coalesce("reached", is_type(EMAIL_UNSUBSCRIBED), F.lit(False))
    redactions = {name: F.when(~is_erased, F.col(name)) for name in ("email", "detail")}
    return (
        bloom_lookup_join(
            activities.select("*", contact_key), erasure_keys, ["contact"]
        )
        .withColumns(
            redactions
            | {"lead_token": F.when(is_erased, lead_token), "erased": is_erased}
        )
        .select(*activities.columns, "lead_token", "erased")
        .transform(apply_layout)
        .withColumn("lead_token", F.coalesce("lead_token", lead_token))
    )


def lead_erasure(
    spark: SparkSession,
    data_dir: str,
    *,
    secret: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Write the activity log with the addresses and reply text of unsubscribed leads removed.

    If `secret` is omitted, a random ephemeral one is used, so tokens differ between runs. Earlier
    table versions in the same `output_dir` retain their data until unused directories are deleted.
    """
    tokenizer = HmacTokenizer(spark, secrets.token_hex() if secret is None else secret)
    table = get_job_table(
        spark, output_dir, "erased_activities", partition_by="week_ending"
    )

    def partition_and_sort(df: DataFrame) -> DataFrame:
        # Sort by lead, because tokens only compress when repeated values are adjacent.
        partitioned = table.arrange(with_partition_dates(df))
        return partitioned.sortWithinPartitions("week_ending", "email", "lead_token")

    redacted = erase_opted_out(
        ACTIVITIES.read(spark, data_dir), tokenizer, partition_and_sort
    )
    table.replace(redacted, arranged=True)
    return table.read().select(*_OUTPUT_COLUMNS, "lead_token", "erased")


def _find_contacts_linked_to_opt_outs(contacts: DataFrame) -> DataFrame:
    """Return distinct contacts that opted out or are connected to one through shared addresses."""
    mailed = contacts.filter(all_not_null("address"))
    hubs = mailed.groupBy("address").agg(
        F.min("contact").alias("hub"), F.count("*").alias("size")
    )
    edges = lookup_join(mailed, hubs.filter(F.col("size") > 1), ["address"]).select(
        "contact", "hub"
    )
    components = materialise(
        connected_components(edges).withColumnRenamed("node", "contact")
    )
    opted_out = contacts.filter("opted_out").select("contact").distinct()
    opt_out_groups = (
        components.join(opted_out, "contact", "left_semi")
        .select("component")
        .distinct()
    )
    linked = lookup_join(components, opt_out_groups, ["component"], "left_semi").select(
        "contact"
    )
    return materialise(opted_out.union(linked).distinct())
