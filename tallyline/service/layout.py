"""Table definitions for the reconciliation store."""

from tallyline.sources.store import Table
from tallyline.sources.tables import PAYMENT_SCHEMA

_PAGE_SCHEMA = "poll_id bigint, page_offset int, fetched_at timestamp_ntz"
_RAW_FIELDS_SCHEMA = (
    "transaction_amount string, date_created string, fetched_at timestamp_ntz"
)

# `row_key` identifies every staged row. Only rows loaded outside the store have a `row_id`.
_STAGED_ROW_SCHEMA = """
    row_key string, row_id bigint, payment_id string, tax_id string, amount decimal(10,2),
    created_at timestamp_ntz
"""

# Manifest of ingested files, each with an upper bound on its records' creation times.
LANDED_FILES = Table(
    "landed_files", "file string, n_bytes bigint, newest timestamp_ntz"
)

# Provider fetch failures.
BAD_PAGES = Table("bad_pages", f"{_PAGE_SCHEMA}, body string, reason string")
FAILED_POLLS = Table(
    "failed_polls",
    "poll_id bigint, window_begin timestamp_ntz, window_end timestamp_ntz, resume_offset int",
    key=("poll_id",),
)

# Load outputs. These three table names match the verdict values.
STAGED = Table(
    "staged",
    f"""
    row_key string, row_id bigint, {PAYMENT_SCHEMA}, ingested_at timestamp_ntz, processed boolean,
    reported boolean
    """,
)
REJECTED = Table(
    "rejected", f"{PAYMENT_SCHEMA}, {_RAW_FIELDS_SCHEMA}, reason string, payload string"
)
HELD = Table("held", REJECTED.columns)

# Temporary table for transfers awaiting the account check. The load discards it before commit.
UNCHECKED = Table("unchecked", f"{REJECTED.columns}, seen_as int")

# Transfers removed from HELD, with their outcomes.
RELEASES = Table("releases", f"{HELD.columns}, opened_at timestamp_ntz, outcome string")

# Reconciliation results. An entry in EXAMINED marks the staged row as processed.
EXAMINED = Table(
    "examined",
    f"""
    {_STAGED_ROW_SCHEMA}, metadata_tax_id string, recorded boolean, reportable boolean, reported boolean
    """,
)
REPORT = Table(
    "report", f"{_STAGED_ROW_SCHEMA}, metadata_tax_id string, line_no bigint"
)
DECISIONS = Table(
    "decisions", f"{_STAGED_ROW_SCHEMA}, reportable boolean, outcome string"
)
ANSWERED_REQUESTS = Table(
    "answered_requests",
    """
    request_id bigint, payment_id string, tax_id string, amount decimal(19,4),
    paid_at timestamp_ntz, outcome string, message string
    """,
)

# Outputs for downstream systems. `origin_key` is a posting's source row key or request id.
POSTINGS = Table(
    "postings",
    """
    origin string, origin_key string, payment_id string, tax_id string, amount decimal(19,4),
    created_at timestamp_ntz
    """,
)
OUTBOX = Table(
    "outbox",
    """
    message_key string, recipients string, copy_recipients string, subject string, body string,
    body_format string, payment_id string, tax_id string, message_no bigint, n_payments bigint
    """,
)

CYCLE_INPUT_TABLES = (
    *(LANDED_FILES, BAD_PAGES, FAILED_POLLS),
    *(STAGED, HELD, REJECTED, EXAMINED, POSTINGS),
)

# Maintenance tables.
BACKFILLED = Table(
    "backfilled", f"{_STAGED_ROW_SCHEMA}, fetched_at timestamp_ntz, cause string"
)
MERGED_COPIES = Table(
    "merged_copies", "row_key string, n_copies bigint, conflicting boolean"
)
REMOVED_COPIES = Table(
    "removed_copies",
    f"{STAGED.columns}, loaded_by bigint, survivor_key string, survivor_row_id bigint",
)
LEDGER = Table(
    "ledger",
    """
    ledger_id bigint, origin string, origin_key string, payment_id string, tax_id string,
    amount decimal(19,4), paid_at timestamp_ntz, recorded_at timestamp_ntz
    """,
)
