"""Default reporting dates. Every job accepts its dates as parameters."""

import datetime as dt

LEDGER_START_DATE = dt.date(2025, 3, 1)
EXPORT_TIME = dt.datetime(2025, 7, 1)
EXPORT_DATE = EXPORT_TIME.date()
# Models predict from this date, leaving the last two weeks of the ledger as a holdout period.
MODEL_CUTOFF = EXPORT_DATE - dt.timedelta(days=14)
MONTH_ENDS = (dt.date(2025, 4, 1), dt.date(2025, 5, 1), dt.date(2025, 6, 1))


def days_before(date: dt.date, days: int) -> dt.date:
    """Return `date` minus the given number of `days`."""
    return date - dt.timedelta(days=days)


def utc_now() -> dt.datetime:
    """Return the current UTC time as a naive datetime."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)
