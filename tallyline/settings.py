"""Provider constants and deployment settings."""

import tomllib
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone
from typing import Any

from tallyline.sources.locations import Location, parse_location

# Values of the provider's status, operation_type and sub_unit fields.
APPROVED = "approved"
DECLINED = "rejected"
UNDECIDED = ("pending", "in_process")
DECIDED = ("approved", "cancelled", "rejected")
REVERSED = ("refunded", "charged_back")
TRANSFER = "money_transfer"
POINT_OF_SALE = "pos_payment"
PAYMENT_LINK = "payment_link"

# Labels that overwrite the metadata of link payments and telephone sales during the load.
LINK_LABEL = "link de pago"
TELESALES_LABEL = "Pago Televentas"
NO_METADATA = "{}"

PAGE_SIZE = 1000


@dataclass(frozen=True)
class ColumnLengthLimits:
    """Maximum length, in characters, of each string column in staging."""

    payment_id: int = 11
    tax_id: int = 20
    description: int = 100
    operation_type: int = 20
    status_detail: int = 30


@dataclass(frozen=True)
class Rules:
    """Rules for dropping payments, skipping the account check and excluding rows from reports."""

    dropped_types: tuple[str, ...] = (POINT_OF_SALE,)
    dropped_phrases: tuple[str, ...] = (
        "Venta presencial",
        "Producto",
        "Pago Bank Transfer QR V3 3.0",
    )
    unchecked_transfers: tuple[str, ...] = ("Devolución de Percepciones Generales",)
    hidden_types: tuple[str, ...] = (POINT_OF_SALE, TRANSFER)
    hidden_phrases: tuple[str, ...] = ("Venta presencial",)
    limits: ColumnLengthLimits = ColumnLengthLimits()


@dataclass(frozen=True)
class MailSettings:
    """Alert and report recipients, and the maximum number of payments per report message."""

    alert_recipient_id: int = 283
    report_recipient_name: str = "OPERACIONES"
    copy_recipients: tuple[str, ...] = ()
    rows_per_message: int = 1000


@dataclass(frozen=True)
class FeedSettings:
    """The provider's time zone, the initial load's start time, and poll window and page sizes.

    By default, an incomplete poll fails the run so the resume point cannot skip its payments. With
    `list_failed_polls`, the run continues and records the poll for a retry.
    """

    utc_offset_hours: float = -4
    first_start: datetime = datetime(2023, 6, 1)
    poll_minutes: float = 60
    page_size: int = PAGE_SIZE
    list_failed_polls: bool = False

    @property
    def clock(self) -> timezone:
        """The time zone of the provider's timestamps."""
        return timezone(timedelta(hours=self.utc_offset_hours))

    def wall_time(self, dt: datetime | None = None) -> datetime:
        """Convert `dt` (default: now) to naive provider-local time. Naive inputs are unchanged."""
        dt = dt or datetime.now(self.clock)
        return dt.astimezone(self.clock).replace(tzinfo=None) if dt.tzinfo else dt


@dataclass(frozen=True)
class AccountingSettings:
    """Optional locations of the accounting source tables and the postings export target."""

    staged: Location | None = None
    ledger: Location | None = None
    clinic_ledger: Location | None = None
    accounts: Location | None = None
    account_openings: Location | None = None
    recipients: Location | None = None
    postings: Location | None = None


@dataclass(frozen=True)
class Settings:
    """All settings for a run."""

    rules: Rules = Rules()
    mail: MailSettings = MailSettings()
    feed: FeedSettings = FeedSettings()
    accounting: AccountingSettings = AccountingSettings()

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Override the defaults from a TOML file with tables such as [mail] and [rules.limits]."""
        with open(path, "rb") as file:
            return _apply_overrides(cls(), tomllib.load(file))


def _apply_overrides(default: Any, override: Any) -> Any:
    if not isinstance(override, dict):
        return tuple(override) if isinstance(override, list) else override
    if default is None:
        return parse_location(override)
    if unknown_keys := override.keys() - vars(default).keys():
        raise ValueError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
    return replace(
        default,
        **{k: _apply_overrides(getattr(default, k), v) for k, v in override.items()},
    )
