"""Column expressions that classify and count activity log rows and X actions for the reports."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachtally.rules import (
    COUNTED_TYPES,
    X_DIRECT_MESSAGE,
    X_REPLIED,
    X_SUCCESS,
    Rules,
)


def is_tracked(rules: Rules) -> Column:
    """Check whether `campaignname` contains a tracked keyword; null if the name is null."""
    name = F.col("campaignname")
    return reduce(operator.or_, (name.contains(word) for word in rules.campaign_words))


def is_type(*types: str) -> Column:
    """Check whether the activity type exactly matches one of `types`."""
    return F.col("type").isin(*types)


def count_by_type(*metrics: str) -> list[Column]:
    """Build count aggregates for `metrics`, by default all four. Duplicate rows are counted."""
    return [
        F.count_if(is_type(COUNTED_TYPES[metric])).alias(metric)
        for metric in metrics or COUNTED_TYPES
    ]


def is_direct_message() -> Column:
    """Check whether an X action is a successfully sent direct message."""
    return (F.col("action_type") == X_DIRECT_MESSAGE) & (F.col("status") == X_SUCCESS)


def is_response() -> Column:
    """Check whether an X action of any type or status records a response from the lead."""
    return F.col("trigger_type") == X_REPLIED


def normalised_address() -> Column:
    """Trim and lowercase `email`, returning null if the result is empty."""
    return F.lower(F.nullif(F.trim("email"), F.lit("")))


def all_not_null(*columns: str) -> Column:
    """Check whether all `columns` are non-null. Unlike `dropna`, supports predicate pushdown."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))
