"""Render outbox messages and resolve their recipients. A separate mailer sends them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.clock import day, floor_div
from tallyline.functions.text import normalize_for_comparison, html_text, or_empty
from tallyline.settings import MailSettings

# Message templates use the wording that operations staff are familiar with.
ALERT_SUBJECT = "Transferencia no conciliada"
ALERT_BODY = (
    "Estimado, se informa que la transacción %s no pudo ser conciliada, ya que no existe en la"
    " base de datos alguna cuenta corriente que se corresponda con el Cuit %s.\n"
    "Monto: %s\n"
    "Tipo de operación: %s\n"
    "Estado: %s"
)
REPORT_HEADING = "Listado de transacciones no encontradas"
REPORT_HEADER_CELLS = (
    "Id de la transaccion",
    "Cuit",
    "Monto",
    "Fecha de la transaccion",
)

_REPORT_HTML_PREFIX = (
    f"<h1>{REPORT_HEADING}</h1><table><thead><tr>"
    + "".join(f"<th>{cell}</th>" for cell in REPORT_HEADER_CELLS)
    + "</tr></thead><tbody>"
)
_REPORT_HTML_SUFFIX = "</tbody></table>"


def resolve_recipients(recipients: DataFrame, recipient_filter: Column) -> Column:
    """Return the distinct matching addresses, sorted and semicolon-separated, or null if none."""
    addresses = F.array_join(F.sort_array(F.collect_set("email")), ";")
    valid_recipients = recipients.where(recipient_filter & (F.col("email") != ""))
    return valid_recipients.agg(F.nullif(addresses, F.lit(""))).scalar()


def render_transfer_alerts(
    held: DataFrame, recipients: DataFrame, mail: MailSettings = MailSettings()
) -> DataFrame:
    """Add a plain-text message to each held transfer."""
    body_columns = (
        "payment_id",
        "tax_id",
        "transaction_amount",
        "operation_type",
        "status",
    )
    recipient_filter = F.col("recipient_id") == mail.alert_recipient_id
    return held.withColumns(
        {
            **_recipient_columns(recipients, recipient_filter, mail),
            "subject": F.lit(ALERT_SUBJECT),
            "body": F.format_string(ALERT_BODY, *map(or_empty, body_columns)),
            "body_format": F.lit("TEXT"),
        }
    )


def render_html_report(
    report: DataFrame, recipients: DataFrame, mail: MailSettings = MailSettings()
) -> DataFrame:
    """Split a numbered report into HTML messages of at most `mail.rows_per_message` payments."""
    cells = (
        "payment_id",
        "tax_id",
        "amount",
        F.date_format(day("created_at"), "dd/MM/yyyy"),
    )
    row_html = F.concat(
        F.lit("<tr><td>"),
        F.concat_ws("</td><td>", *map(html_text, cells)),
        F.lit("</td></tr>"),
    )
    lines = F.sort_array(F.collect_list(F.struct("line_no", row_html.alias("html"))))
    message_no = floor_div(F.col("line_no") - 1, mail.rows_per_message) + 1
    messages = report.groupBy(message_no.alias("message_no")).agg(
        F.count("*").alias("n_payments"),
        F.concat(
            F.lit(_REPORT_HTML_PREFIX),
            F.array_join(lines["html"], ""),
            F.lit(_REPORT_HTML_SUFFIX),
        ).alias("body"),
    )
    recipient_filter = (
        normalize_for_comparison("name") == mail.report_recipient_name.lower()
    )
    return messages.withColumns(
        {
            **_recipient_columns(recipients, recipient_filter, mail),
            "subject": F.format_string(f"{REPORT_HEADING} (%d)", "message_no"),
            "body_format": F.lit("HTML"),
        }
    )


def extract_table_rows() -> Column:
    """Extract the HTML payment rows from the `body` of a report message."""
    length = F.length("body") - len(_REPORT_HTML_PREFIX) - len(_REPORT_HTML_SUFFIX)
    return F.substring("body", len(_REPORT_HTML_PREFIX) + 1, length)


def _recipient_columns(
    recipients: DataFrame, recipient_filter: Column, mail: MailSettings
) -> dict[str, Column]:
    return {
        "recipients": resolve_recipients(recipients, recipient_filter),
        "copy_recipients": F.lit(";".join(mail.copy_recipients) or None).cast("string"),
    }
