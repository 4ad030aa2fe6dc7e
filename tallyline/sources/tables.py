"""Externally owned input tables for reconciliation, and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Fields parsed from each provider record.
RECORD_SCHEMA = """
    id string,
    payer struct<identification: struct<number: string>>,
    transaction_amount string,
    date_created string,
    description string,
    metadata string,
    operation_type string,
    status string,
    status_detail string,
    external_reference string,
    point_of_interaction struct<business_info: struct<sub_unit: string>>
"""

# Payment columns after ingestion.
PAYMENT_SCHEMA = """
    payment_id string, tax_id string, amount decimal(10,2), created_at timestamp_ntz,
    description string, metadata string, operation_type string, status string,
    status_detail string
"""

SCHEMAS = {
    "feed_pages": """
        poll_id bigint, page_offset int, window_begin timestamp_ntz, window_end timestamp_ntz,
        fetched_at timestamp_ntz, body string
    """,
    "payments": f"{RECORD_SCHEMA}, fetched_at timestamp_ntz",
    "staged": f"""
        row_id bigint, {PAYMENT_SCHEMA}, ingested_at timestamp_ntz, batch_id bigint,
        processed boolean, reported boolean
    """,
    "ledger": """
        ledger_id bigint, payment_id string, tax_id string, amount decimal(19,4),
        paid_at timestamp_ntz, recorded_at timestamp_ntz
    """,
    "clinic_ledger": "payment_id string, amount decimal(19,4), recorded_at timestamp_ntz",
    "accounts": "account_number string",
    "account_openings": "account_number string, opened_at timestamp_ntz",
    "force_requests": """
        request_id bigint, payment_id string, tax_id string, amount decimal(19,4),
        paid_at timestamp_ntz
    """,
    "recipients": "recipient_id bigint, name string, email string",
}


@dataclass(frozen=True)
class Books:
    """Reference data for reconciling payments. `staged` holds any rows loaded outside the store."""

    ledger: DataFrame
    clinic_ledger: DataFrame
    accounts: DataFrame
    recipients: DataFrame
    staged: DataFrame | None = None


def table_path(folder: str, name: str) -> str:
    """Return a table's path under `folder`, which may be a Parquet file or directory."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


class Tables:
    """A directory of tables. Each attribute access, such as `tables.ledger`, reads current data."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            table_path(self.folder, name)
        )

    @property
    def ledgers(self) -> tuple[DataFrame, DataFrame]:
        """The main ledger and the clinic ledger."""
        return self.ledger, self.clinic_ledger

    def books(self, with_staged: bool = True) -> Books:
        """Read the current reference data for reconciliation."""
        staged_df = self.staged if with_staged else None
        return Books(
            self.ledger, self.clinic_ledger, self.accounts, self.recipients, staged_df
        )
