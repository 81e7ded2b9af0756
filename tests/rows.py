"""Builders for source rows. All addresses, names and payloads are synthetic test data."""

import json
import random
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reachtally.sources.tables import ACTIONS, ACTIVITIES, DELIVERIES, SEQUENCES

TABLES = {
    "activities": ACTIVITIES,
    "actions": ACTIONS,
    "sequences": SEQUENCES,
    "deliveries": DELIVERIES,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ids = count(10_000)

at = datetime.fromisoformat
day = date.fromisoformat


def make_activity(
    event_time, kind="emailsSent", email="a@x", campaign="Web3 Founders", **overrides
) -> dict:
    """Build an activity log row, generating a unique ID unless one is provided."""
    return {
        "activity_id": next(_ids),
        "createdat": event_time and at(event_time),
        "type": kind,
        "email": email,
        "campaignname": campaign,
        "loaded_at": at("2024-08-01"),
    } | overrides


def make_action(
    sequence, lead, event_time="2024-08-12 10:00", snapshot="2024-08-14", **overrides
) -> dict:
    """Build an X action row, defaulting to a successfully sent direct message."""
    return {
        "action_id": next(_ids),
        "sequence_id": sequence,
        "lead_id": lead,
        "created_at": at(event_time),
        "action_type": "SEND_TWITTER_DM",
        "status": "SUCCESS",
        "updated_date": day(snapshot),
    } | overrides


def sequence(uuid, account=411, snapshot="2024-08-14") -> dict:
    """Build a row for the sequences table."""
    return {"uuid": uuid, "twitter_oauth_id": account, "updated_date": day(snapshot)}


def delivery(payload, received="2024-08-20 12:00") -> dict:
    """Build a raw feed row, serializing dict payloads to JSON."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {"delivery_id": next(_ids), "received_at": at(received), "payload": text}


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Append one Parquet file to each of the four tables in `folder`."""
    for name, table in TABLES.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype]) for column, dtype in table.columns.items()
        )
        table_dir = Path(table.path(folder))
        table_dir.mkdir(parents=True, exist_ok=True)
        # The underscore prefix hides the file from running streams until it is fully written.
        temp_file = table_dir / "_draft"
        pq.write_table(pa.Table.from_pylist(rows.get(name, []), schema), temp_file)
        temp_file.rename(table_dir / f"part-{next(_ids):09d}.parquet")
    return str(folder)


def make_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate random low-cardinality rows with many ties, duplicates, nulls and near matches."""
    rng = random.Random(seed)

    def nullable_choice(*values):
        return None if rng.random() < 0.06 else rng.choice(values)

    def random_timestamp() -> datetime:
        days = rng.choice(
            [rng.randint(-12, 12), rng.randint(-12, 12), rng.randint(-70, 0)]
        )
        offset = timedelta(days, hours=rng.choice([0, 0, 9, 17]))
        timestamp = (
            at("2024-08-11")
            + offset
            + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        )
        edge_cases = [
            "1970-01-01",
            "1969-12-31 23:59:59.5",
            "2024-03-10 02:30",
            "2024-03-31 02:30",
        ]
        return (
            at(rng.choice([*edge_cases, "2024-11-03 01:30"]))
            if rng.random() < 0.02
            else timestamp
        )

    def random_email():
        edge_cases = ["", " ", "A@X", "a@x", "a@x ", " É@x", "é@x", "😀@x", "ｚ@x"]
        return nullable_choice(
            rng.choice(edge_cases),
            *(f"p{rng.randrange(size)}@x" for size in (4, 150, 150)),
        )

    def random_activity_type():
        rare = ["emailsBounced", "emailsUnsubscribed", "linkedinReplied", "EmailsSent"]
        common = ["emailsOpened", "emailsReplied", "linkedinSent", "linkedinInviteDone"]
        return nullable_choice(*["emailsSent"] * 5, *common, rng.choice(rare))

    def random_campaign():
        return nullable_choice(
            "Web3 😀", "Web3 ｚ", "Web2 ", "Web2+Web3", "web3", "Web 3", "Ｗｅｂ3", ""
        )

    def random_snapshot_date():
        return nullable_choice(
            *(
                date(2024, 8, day_of_month)
                for day_of_month in (12, 13, 14, 14, 16, 19, 21, 21)
            )
        )

    def random_payload():
        fields = {
            "id": nullable_choice(*(rng.randrange(700) for _ in range(12)), "7", 7.5),
            "createdAt": nullable_choice(
                *(random_timestamp().isoformat(sep) for sep in "TTT   "), "2024-08-20"
            ),
            "type": nullable_choice(random_activity_type(), random_activity_type(), 5),
            "email": random_email(),
            "campaignName": random_campaign(),
            "meta": {"id": 1},
        }
        text = json.dumps(dict(rng.sample(list(fields.items()), len(fields))))
        return nullable_choice(*[text] * 12, text[:-1], f"[{text}]", f"{text} x")

    activities = [
        {
            "activity_id": rng.randrange(600),
            "createdat": nullable_choice(random_timestamp()),
            "type": random_activity_type(),
            "email": random_email(),
            "campaignname": random_campaign(),
            "leadid": nullable_choice(
                rng.randrange(8), *(rng.randrange(5000) for _ in range(4))
            ),
            "sequencestep": nullable_choice(0, 1, 2),
            "loaded_at": at("2024-08-14")
            + timedelta(minutes=rng.choice([-9, 0, 25, 27, 1440])),
        }
        for _ in range(700)
    ]
    activities += [
        row | {"campaignname": random_campaign()} for row in rng.sample(activities, 150)
    ]
    actions = [
        {
            "action_id": rng.randrange(150),
            "sequence_id": nullable_choice(*"abcdefgh"),
            "lead_id": nullable_choice("", *(f"L{i}" for i in range(12))),
            "created_at": nullable_choice(random_timestamp()),
            "action_type": nullable_choice(
                *["SEND_TWITTER_DM"] * 4, "FOLLOW", "send_twitter_dm"
            ),
            "status": nullable_choice(*["SUCCESS"] * 4, "PENDING", "FAILED", "SKIPPED"),
            "trigger_type": nullable_choice("REPLIED", "Replied", None),
            "updated_date": random_snapshot_date(),
        }
        for _ in range(600)
    ]
    actions += [
        row | {"updated_date": random_snapshot_date()}
        for row in rng.choices(actions, k=600)
    ]
    sequences = [
        {
            "uuid": nullable_choice(*"abcdefg"),
            "twitter_oauth_id": nullable_choice(411, 522, 999),
            "updated_date": random_snapshot_date(),
        }
        for _ in range(80)
    ]
    return {
        "activities": activities + rng.sample(activities, 80),
        "actions": actions + rng.sample(actions, 80),
        "sequences": sequences + rng.sample(sequences, 20),
        "deliveries": [
            delivery(random_payload(), f"2024-08-2{rng.randrange(3)}")
            for _ in range(500)
        ],
    }
