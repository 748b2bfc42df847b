"""Logging of the summary reports that jobs produce alongside their results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("statframe.report")


def report(title: str, summary: DataFrame) -> None:
    """Collect a summary to the driver and log it. Its size must not depend on the input row count."""
    table = summary.toPandas().to_string(index=False, float_format="{:.8g}".format)
    log.info("%s\n%s", title, table)
