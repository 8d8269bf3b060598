"""Report rendering: bar metrics, per-habit HTML blocks, one page per user, and the outbox.

All formatting is done with built-in string functions. A page gathers the
blocks of one user, which are bounded by the number of habit names in the
dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlake.config import MONTH_COLOR, REPORT_SUBJECT, YEAR_COLOR
from habitlake.functions import text as T

def _bar(colour: str) -> str:
    """A labelled column: its text, then a coloured strip of a given height."""
    return f'<li><small>%s</small><hr style="border:0;width:2rem;height:%dpx;background:{colour}"></li>'


#: Label and height of the year, label and height of the month, then the habit's name.
HABIT_CARD = (
    '<figure style="float:left;min-width:8rem"><ul style="display:flex;gap:1rem;align-items:end;list-style:none">'
    + _bar(YEAR_COLOR) + _bar(MONTH_COLOR) + "</ul><figcaption>%s</figcaption></figure>"
)

PAGE_OPENING = (
    '<!DOCTYPE html><html lang="es"><head><meta charset="utf-8"><title>Hábitos: cumplimiento del mes</title></head>'
    "<body><h1>Cumplimiento de tus hábitos</h1><dl>"
    f'<dt style="color:{YEAR_COLOR}">naranja</dt><dd>media de lo que va de año</dd>'
    f'<dt style="color:{MONTH_COLOR}">azul</dt><dd>este mes</dd></dl><main>'
)
PAGE_CLOSING = "</main></body></html>"


def bar_height(ratio_col: str) -> F.Column:
    """max(trunc((r / 100) * 100), 1) in double arithmetic, r = ratio or 0.0; no upper cap."""
    r = F.coalesce(F.col(ratio_col).cast("double"), F.lit(0.0))
    return F.greatest((r / 100.0 * 100.0).try_cast("int"), F.lit(1))


def chart_metrics(ytd: DataFrame) -> DataFrame:
    """Bar labels and heights of year-to-date rows, with the escaped display name."""
    return ytd.select(
        "user_id", "name",
        T.html_escape(T.capitalize(F.col("name"))).alias("display_name"),
        T.ratio_label(F.col("ytd_ratio")).alias("year_label"),
        T.ratio_label(F.col("current_ratio")).alias("month_label"),
        bar_height("ytd_ratio").alias("year_height"),
        bar_height("current_ratio").alias("month_height"),
    )


def habit_blocks(metrics: DataFrame) -> DataFrame:
    """One HTML fragment per user and habit: year bar, month bar, then the name."""
    return metrics.select(
        "user_id", "name",
        F.format_string(HABIT_CARD, F.col("year_label"), F.col("year_height"), F.col("month_label"),
                        F.col("month_height"), F.col("display_name")).alias("html"),
    )


def report_documents(blocks: DataFrame, recipients: DataFrame, month: str) -> DataFrame:
    """One page per recipient user, with its blocks in code-point order of name (none still gives a page)."""
    per_user = blocks.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("name", "html"))).alias("_blocks")
    )
    users = recipients.select("user_id").distinct()
    joined = users.join(per_user, "user_id", "left")
    items = F.coalesce(F.col("_blocks"), F.array().cast("array<struct<name:string,html:string>>"))
    return joined.select(
        "user_id",
        F.lit(month).alias("month_date"),
        F.size(items).cast("int").alias("blocks"),
        F.concat(F.lit(PAGE_OPENING), F.array_join(F.transform(items, lambda b: b["html"]), ""), F.lit(PAGE_CLOSING))
        .alias("html"),
    )


def recipient_addresses(recipients: DataFrame) -> DataFrame:
    """Trimmed address per recipient row and whether it can receive mail."""
    address = T.strip_space(F.col("email"))
    return recipients.select("user_id", address.alias("address"), T.is_mail_address(address).alias("valid"))


def report_outbox(documents: DataFrame, addresses: DataFrame, subject: str = REPORT_SUBJECT) -> DataFrame:
    """One mail per valid recipient and month: sender = recipient = address, fixed subject, the page."""
    valid = addresses.where(F.col("valid")).select("user_id", "address")
    return documents.join(valid, "user_id").select(
        "user_id", "month_date", F.col("address").alias("sender"), F.col("address").alias("recipient"),
        F.lit(subject).alias("subject"), "html",
    )
