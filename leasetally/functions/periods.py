"""Billing calendar: which month a run bills and how that month is labelled.

A run bills the month that ended before the run, except in a month's last five days, when
it bills the month that is ending. Every function exists twice: as a plain Python helper
for the driver (partition paths, file names) and as a Column expression for rows.
"""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days a run looks ahead when it picks the period it bills.
LOOKAHEAD_DAYS = 5


def billing_period(as_of: date) -> date:
    """Last day of the month before the month of ``as_of + 5 days``."""
    ahead = as_of + timedelta(days=LOOKAHEAD_DAYS)
    return ahead.replace(day=1) - timedelta(days=1)


def previous_month_end(period: date) -> date:
    """Last day of the month before ``period``'s month."""
    return period.replace(day=1) - timedelta(days=1)


def month_end(day: date) -> date:
    """Last day of ``day``'s month."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def billing_period_col(day: Column) -> Column:
    """Column version of :func:`billing_period` for a date or timestamp column."""
    return F.date_sub(F.trunc(F.date_add(F.to_date(day), LOOKAHEAD_DAYS), "month"), 1)


def row_date_label(period: date) -> str:
    """``MM/DD/YYYY``, the date written on every line and in the upload."""
    return period.strftime("%m/%d/%Y")


def report_label(period: date) -> str:
    """``MM_YYYY``, used in report names."""
    return period.strftime("%m_%Y")


def upload_label(period: date) -> str:
    """``MMYY``, the prefix of the invoice upload file name."""
    return period.strftime("%m%y")


def id_label(period: date) -> str:
    """``YYMM``, the prefix of an invoice external id."""
    return period.strftime("%y%m")
