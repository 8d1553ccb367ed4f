"""Job summary reports containing counts and sample rows."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kilotrace.sources.files import Journal

Report = dict[str, object]

log = logging.getLogger(__name__)


def preview(
    df: DataFrame,
    limit: int,
    columns: Sequence[str] = ("*",),
    order_by: Sequence[str] = (),
) -> list[dict]:
    """Collect up to ``limit`` untruncated rows for a report: the first by ``order_by`` if given, else arbitrary."""
    ordered_df = df.orderBy(*order_by) if order_by else df
    return [row.asDict() for row in ordered_df.select(*columns).take(limit)]


def log_report(title: str, report: Report) -> None:
    """Log a report with one line per metric or table row."""
    lines = [title]
    for name, value in report.items():
        for item in value if isinstance(value, list) else [value]:
            lines.append(
                f"  {name}: {json.dumps(item, ensure_ascii=False, default=str)}"
            )
    log.info("\n".join(lines))


def publish_report(
    spark: SparkSession, output_dir: str, title: str, report: Report
) -> None:
    """Log a report and append it to the report history in ``<output_dir>/_reports``."""
    log_report(title, report)
    Journal(spark, f"{output_dir}/_reports").append({"title": title, **report})
