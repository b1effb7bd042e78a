"""Log data quality findings without collecting them all to the driver."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def log_findings(findings: DataFrame, description: str) -> int:
    """Return the number of findings and, if there are any, log it with the first as an example."""
    count, example = findings.agg(F.count("*"), F.min(F.struct("*"))).first()
    if count:
        log.warning("%d %s, such as %s", count, description, example.asDict())
    return count
