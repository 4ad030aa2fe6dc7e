"""Queue alerts and reports in the outbox table for a mailer to send."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.notify import render_html_report, render_transfer_alerts
from tallyline.service.layout import OUTBOX
from tallyline.settings import MailSettings
from tallyline.sources.store import Run


def write_alerts(
    run: Run, held: DataFrame, recipients: DataFrame, settings: MailSettings
) -> None:
    """Write one alert per held transfer to the outbox."""
    messages = render_transfer_alerts(held, recipients, settings).withColumns(
        {"message_no": F.monotonically_increasing_id() + 1, "n_payments": F.lit(1)}
    )
    write_outbox(run, "alert", messages)


def write_report_mail(
    run: Run, report: DataFrame, recipients: DataFrame, settings: MailSettings
) -> None:
    """Write a numbered report to the outbox. An empty report produces no message."""
    messages = render_html_report(report, recipients, settings)
    write_outbox(run, "report", messages, blank=("payment_id", "tax_id"))


def write_outbox(
    run: Run, message_type: str, messages: DataFrame, blank: tuple[str, ...] = ()
) -> None:
    """Append numbered messages to the outbox with unique message keys."""
    message_key = F.concat(F.lit(f"{message_type}-{run.key_prefix()}"), "message_no")
    run.append(OUTBOX, messages.withColumn("message_key", message_key), blank)
