"""Process a folder of order emails into orders, order lines, an audit log and a review queue."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.quality import outputs
from ordermill.quality.outcomes import check_orders, classify_status
from ordermill.quality.summaries import flag_summary, status_summary
from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.session import run_concurrently
from ordermill.sources.csv_files import write_csv_outputs
from ordermill.sources.documents import DocumentReader, json_reader
from ordermill.sources.folder import (
    SourceFolder,
    first_n_files,
    scan_emails,
    sidecars_in,
)
from ordermill.sources.mail import read_order_docs
from ordermill.sources.masters import NO_MASTERS, Masters
from ordermill.storage import (
    Location,
    materialize,
    create_scratch_folder,
    short_lived_folder,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProcessedMails:
    """A batch of processed emails. Both DataFrames are materialized to avoid reparsing on read."""

    checked: DataFrame
    outcomes: DataFrame

    @property
    def email_log(self) -> DataFrame:
        return outputs.email_log(self.outcomes)

    def tables(self) -> dict[str, DataFrame]:
        """Return the four output tables by name. Each row includes its source email's ``path``."""
        return {
            "sales_order": outputs.accepted_orders(self.checked),
            "order_line": outputs.flatten_order_lines(self.checked),
            "email_log": self.email_log,
            "review_required": outputs.review_queue(self.outcomes),
        }


def process_orders(
    spark: SparkSession,
    source: str | SourceFolder | DataFrame,
    out_dir: str,
    masters: Masters = NO_MASTERS,
    *,
    limit: int | None = None,
    run_at: datetime | None = None,
    reader: DocumentReader = json_reader,
    rules: Rules = DEFAULT_RULES,
) -> ProcessedMails:
    """Process every email, overwrite the four CSV outputs in ``out_dir`` and log a summary.

    Unreadable files are recorded in the audit log and do not fail the job.

    Args:
        source: a source folder, its path, or a DataFrame of its files.
        masters: the master data keys used to flag new customers and unknown products.
        limit: process only the first N emails, ordered by file name.
        run_at: the fallback timestamp for emails without a valid date; defaults to now.
        reader: the order document reader; pass ``pdf_reader()`` for real PDFs.
    """
    if not isinstance(source, SourceFolder | DataFrame):
        source = SourceFolder(spark, source, rules)
    emails = (
        source.mails()
        if isinstance(source, SourceFolder)
        else scan_emails(source, rules)
    )
    if limit is not None:
        emails = first_n_files(emails, limit)
    sidecars = sidecars_in(source, rules)
    with short_lived_folder(spark) as decoded_dir:
        docs = read_order_docs(
            emails, sidecars, run_at or datetime.now(UTC), decoded_dir, reader
        )
        processed = assess_mails(docs, masters, create_scratch_folder(spark), rules)
    exports = {name: df.drop("path") for name, df in processed.tables().items()}
    run_concurrently(
        spark,
        lambda: write_csv_outputs(spark, exports, out_dir),
        lambda: log_summary(processed.email_log, rules),
    )
    return processed


def assess_mails(
    docs: DataFrame, masters: Masters, work_dir: Location, rules: Rules = DEFAULT_RULES
) -> ProcessedMails:
    """Parse, validate and flag decoded emails, materializing the results under ``work_dir``.

    Materializing also snapshots the flags, so they don't change when a later load updates master data.
    """
    checked = materialize(check_orders(docs, rules), work_dir / "checked_orders")
    return ProcessedMails(
        checked, materialize(classify_status(checked, masters), work_dir / "outcomes")
    )


def log_summary(email_log: DataFrame, rules: Rules = DEFAULT_RULES) -> None:
    """Log email counts by status and by flag, warning for each flag that trips the alert threshold."""
    statuses, flags = run_concurrently(
        email_log.sparkSession,
        lambda: status_summary(email_log).collect(),
        lambda: flag_summary(email_log, rules).collect(),
    )
    headline_counts = {row.headline: row.headline_mails for row in statuses}
    log.info(
        "%d mails: %d OK, %d to review, %d failed",
        sum(headline_counts.values()),
        *(headline_counts.get(headline, 0) for headline in ("OK", "REVIEW", "ERROR")),
    )
    for row in sorted(statuses):
        log.info(
            "Status %s: %d mails (%.1f%%)",
            row.processing_status,
            row.mails,
            100 * row.share,
        )
    for row in sorted(flags, key=lambda row: row.position):
        alert_suffix = ", too many to review one by one" if row.alert else ""
        level = logging.WARNING if row.alert else logging.INFO
        log.log(
            level,
            "Flag %s: %d mails (%.1f%%)%s",
            row.flag,
            row.mails,
            100 * row.share,
            alert_suffix,
        )
