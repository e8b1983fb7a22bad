"""Logging for job reports, the small dataclasses that jobs return to summarize a run."""

import logging
from typing import TypeVar

Report = TypeVar("Report")

_log = logging.getLogger("playlytics")


def log_report(report: Report) -> Report:
    """Log a job report and return it unchanged."""
    _log.info("%s", report)
    return report
