"""Source system constants and configurable reporting rules."""

from collections.abc import Sequence
from dataclasses import dataclass

# Values of the activity log's `type` column.
EMAIL_SENT = "emailsSent"
EMAIL_OPENED = "emailsOpened"
EMAIL_REPLIED = "emailsReplied"
EMAIL_BOUNCED = "emailsBounced"
EMAIL_UNSUBSCRIBED = "emailsUnsubscribed"
LI_REQUEST_SENT = "linkedinSent"
LI_INVITE_DONE = "linkedinInviteDone"
LI_REPLIED = "linkedinReplied"

# Values of the X actions' `action_type`, `status` and `trigger_type` columns.
X_DIRECT_MESSAGE = "SEND_TWITTER_DM"
X_PENDING = "PENDING"
X_SUCCESS = "SUCCESS"
X_FAILED = "FAILED"
X_SKIPPED = "SKIPPED"
X_REPLIED = "REPLIED"

# Maps each count metric to its activity type. Completed invitations are reported as messages.
COUNTED_TYPES = {
    "emails_sent": EMAIL_SENT,
    "replies": EMAIL_REPLIED,
    "li_requests_sent": LI_REQUEST_SENT,
    "li_messages_sent": LI_INVITE_DONE,
}

CAMPAIGN_METRICS = (
    "emails_sent",
    "replies",
    "new_leads",
    "li_requests_sent",
    "li_messages_sent",
)
X_METRICS = ("unique_x_dms", "x_responses")


@dataclass(frozen=True)
class Rules:
    """Configuration that defines the scope of the reports.

    Attributes:
        campaign_words: a campaign is tracked if its name contains any of these (case-sensitive).
        accounts: IDs of the X accounts whose sequences are included.
        local_zone: the time zone of the activity log's wall-clock timestamps.
    """

    campaign_words: Sequence[str] = ("Web3", "Web2")
    accounts: Sequence[int] = (411, 522)
    local_zone: str = "America/Los_Angeles"

    def __post_init__(self) -> None:
        if isinstance(self.campaign_words, str) or not self.campaign_words:
            raise ValueError("campaign_words must be a non-empty sequence of words")


DEFAULT_RULES = Rules()
