"""Estimate the probability that a lead eventually replies, given only its latest activity type.

Each campaign's enrolments are modelled as paths through a Markov chain over activity types, with
reply and no reply as the absorbing states.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.outreach import is_type
from reachtally.operators.timelines import build_path_steps
from reachtally.rules import EMAIL_REPLIED, LI_REPLIED
from reachtally.sources.tables import ACTIVITIES

REPLY_TYPES = (EMAIL_REPLIED, LI_REPLIED)


def count_transitions(activities: DataFrame) -> DataFrame:
    """Count transitions from `type` to `next_type` per campaign.

    A path is an enrolment's distinct activities ordered by time and type, up to its first reply.
    A null `next_type` means the path ended without a reply.
    """
    enrolment_key = ["leadid", "campaignname"]
    steps = build_path_steps(
        activities, enrolment_key, "createdat", "type", ends_path=is_type(*REPLY_TYPES)
    )
    return steps.groupBy(
        "campaignname", "type", F.col("next_value").alias("next_type")
    ).count()


def compute_reply_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute `visits` and the probability of ending in a reply, per campaign and activity type.

    A state's probability is the weighted mean over its next states, giving one linear equation per
    type. A task only holds a campaign's transition counts, regardless of its activity volume.
    """

    def solve_markov_chain(group: pa.Table) -> pa.Table:
        types = group["type"].unique()
        counts = group["count"].to_numpy()
        row_indices = pc.index_in(group["type"], types).to_numpy()
        states = pa.concat_arrays([types, pa.array(REPLY_TYPES)])
        column_indices = (
            pc.index_in(group["next_type"], states).fill_null(len(states)).to_numpy()
        )
        count_matrix = np.zeros((len(types), len(states) + 1), np.int64)
        count_matrix[row_indices, column_indices] = counts
        transient = count_matrix[:, : len(types)]
        replies = count_matrix[:, len(types) : -1]
        visits = count_matrix.sum(1)

        # Exclude states that cannot reach a reply, so their probability is exactly 0.
        reaches_reply = replies.any(1)
        while (frontier := ~reaches_reply & transient[:, reaches_reply].any(1)).any():
            reaches_reply |= frontier
        coefficients = np.diag(visits) - transient
        probabilities = np.zeros(len(types))
        probabilities[reaches_reply] = np.linalg.solve(
            coefficients[reaches_reply][:, reaches_reply], replies[reaches_reply].sum(1)
        )
        return pa.table(
            {
                "campaignname": group["campaignname"][: len(types)],
                "type": types,
                "visits": visits,
                "reply_chance": probabilities.clip(0, 1),
            }
        )

    output_schema = "campaignname string, type string, visits long, reply_chance double"
    return transitions.groupBy("campaignname").applyInArrow(
        solve_markov_chain, output_schema
    )


def reply_chance_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lead's reply probability by campaign and latest activity type."""
    return compute_reply_probabilities(
        count_transitions(ACTIVITIES.read(spark, data_dir))
    )
