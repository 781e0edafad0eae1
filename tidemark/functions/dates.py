"""Date parsing rules shared by launches, transactions and the run log.

Two kinds of dates appear in the data:

* the *run date* of a launch, written by people as year-month-day joined by
  hyphens, where month and day may have one or two digits ("2023-3-7");
* the *sale day* of a transaction line, written by machines as ``yyyyMMdd``
  or, in some deliveries, ``yyyy-MM-dd``.

Both must name a real calendar day; anything else becomes null.  Everything
here is a JVM-side column expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}$"
SALE_DATE_COMPACT = r"^\d{8}$"
SALE_DATE_HYPHEN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_date_from_text(text: Column | str) -> Column:
    """Parse a hyphenated year-month-day run date; null when it is not a real day."""
    t = _col(text)
    return F.when(t.rlike(RUN_DATE_PATTERN), F.try_to_date(t, "yyyy-M-d"))


def resolve_run_date(execution_date: Column | str, requested_at: Column | str) -> Column:
    """The run date of a launch: its execution date, or the launch day when none is given."""
    e = _col(execution_date)
    return F.when(e.isNull(), F.to_date(_col(requested_at))).otherwise(run_date_from_text(e))


def bad_execution_date(execution_date: Column | str) -> Column:
    """True when an execution date is given but does not name a real day."""
    e = _col(execution_date)
    return e.isNotNull() & run_date_from_text(e).isNull()


def sale_date_from_text(text: Column | str) -> Column:
    """Parse a sale day written as ``yyyyMMdd`` or ``yyyy-MM-dd``; null otherwise."""
    t = _col(text)
    return (
        F.when(t.rlike(SALE_DATE_COMPACT), F.try_to_date(t, "yyyyMMdd"))
        .when(t.rlike(SALE_DATE_HYPHEN), F.try_to_date(t, "yyyy-MM-dd"))
    )


def compact_sale_date(text: Column | str) -> Column:
    """Parse only the ``yyyyMMdd`` form of a sale day; null otherwise."""
    t = _col(text)
    return F.when(t.rlike(SALE_DATE_COMPACT), F.try_to_date(t, "yyyyMMdd"))


_RUN_DATE_RE = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})")


def parse_run_date(value: str | _dt.date | None) -> _dt.date:
    """Parse a run date given as a job parameter, on the driver, before any job starts.

    Accepts a ``date`` or text in the run-date form; ``None`` means today.  The
    caller's value is never changed.  Raises ``ValueError`` for anything else.
    """
    if value is None:
        return _dt.date.today()
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    m = _RUN_DATE_RE.fullmatch(str(value))
    if not m:
        raise ValueError(f"execution date {value!r} is not year-month-day")
    y, mo, d = (int(g) for g in m.groups())
    return _dt.date(y, mo, d)
