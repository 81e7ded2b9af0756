"""Match replies to recent sends from the same enrolment, regardless of arrival order.

Deduplicated sends and replies are stored in a state table partitioned by week. Each batch reads its
own and adjacent weeks, and its cost scales with the number of new events and their matches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import WEEK, week_ending
from reachtally.functions.outreach import is_type, all_not_null
from reachtally.operators.joins import lookup_join
from reachtally.operators.range_pairs import range_join
from reachtally.operators.tally import explode_literals
from reachtally.rules import EMAIL_REPLIED, EMAIL_SENT
from reachtally.sources.stored_table import StoredTable, get_job_table
from reachtally.sources.tables import ACTIVITIES, DEFAULT_BATCH_BYTES
from reachtally.sources.workspace import materialise, resolve_output_dir
from reachtally.streaming.running import append_rows, run_stream

_EVENT_COLUMNS = ["leadid", "activity_id", "createdat", "type"]


def find_new_matches(events: DataFrame) -> DataFrame:
    """Join sends to replies with the same `leadid` 0 to 168 hours later, where either `is_new`.

    New sends are joined to all replies, and previously seen sends only to new replies.
    """
    columns = ("leadid", "activity_id", "createdat")
    sends = events.filter(is_type(EMAIL_SENT)).select(*columns, "is_new")
    join_flags = F.when(F.col("is_new"), F.lit([True, False])).otherwise(F.lit([True]))
    replies = events.filter(is_type(EMAIL_REPLIED)).select(
        *columns, F.explode(join_flags)
    )
    return range_join(
        sends.toDF("leadid", "send_id", "sent_at", "is_new_send"),
        replies.toDF("leadid", "reply_id", "replied_at", "is_new_send"),
        keys=["leadid", "is_new_send"],
        times=("sent_at", "replied_at"),
        span=WEEK,
    ).drop("is_new_send")


def update_matches(
    seen: StoredTable, matches: StoredTable, batch: DataFrame, batch_id: int
) -> None:
    """Append a batch's new matches, then record its new events in `seen`."""
    is_matchable = is_type(EMAIL_SENT, EMAIL_REPLIED) & all_not_null(
        "leadid", "createdat"
    )
    incoming = materialise(
        batch.filter(is_matchable).select(*_EVENT_COLUMNS).distinct()
    )
    events = incoming.withColumn("is_new", F.lit(True))
    if seen.version:
        existing = _read_candidate_events(seen, incoming).select(
            *_EVENT_COLUMNS, F.lit(False)
        )
        is_new = F.bool_and("is_new").alias("is_new")
        events = materialise(
            events.union(existing).groupBy(*_EVENT_COLUMNS).agg(is_new)
        )
    new_matches = find_new_matches(events)
    append_rows(
        matches,
        new_matches.withColumn("week_ending", week_ending("replied_at")),
        batch_id,
    )
    unseen = events.filter("is_new").select(
        *_EVENT_COLUMNS, week_ending("createdat").alias("week_ending")
    )
    append_rows(seen, unseen, batch_id)


def stream_reply_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Incrementally match replies to their enrolment's sends from the preceding seven days."""
    output_dir = resolve_output_dir(spark, output_dir)
    seen = get_job_table(
        spark, output_dir, "seen_sends_and_replies", partition_by="week_ending"
    )
    matches = get_job_table(
        spark, output_dir, "live_reply_matches", partition_by="week_ending"
    )
    activities = ACTIVITIES.only(*_EVENT_COLUMNS).stream(spark, data_dir, batch_bytes)
    run_stream(activities, partial(update_matches, seen, matches), matches, every)
    return matches.read().drop("week_ending")


def _read_candidate_events(seen: StoredTable, incoming: DataFrame) -> DataFrame:
    """Read stored events for the incoming enrolments from the same and adjacent weeks."""
    weeks = explode_literals(
        F.date_add(week_ending("createdat"), 7 * offset) for offset in (-1, 0, 1)
    )
    candidates = seen.read(
        seen.partitions_of(incoming.select(weeks.alias("week_ending")))
    )
    return lookup_join(
        candidates, incoming.select("leadid").distinct(), ["leadid"], "left_semi"
    )
