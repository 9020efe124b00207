"""Column expressions shared by the jobs.

Everything here builds built-in Spark expressions, so it stays inside
whole-stage code generation; nothing runs per row in Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status and channel codes of the extract.
ACTIVE_BOOKING = ("pending", "confirmed", "in_use")
WAITING_BOOKING = ("pending", "confirmed")
BLOCKED_TABLE = ("locked", "maintenance")
TABLE_STATUSES = ("free", "reserved", "occupied", "locked", "maintenance")
SETTABLE_TABLE_STATUSES = ("free", "locked", "maintenance")
PAID, UNPAID, CANCELLED_INVOICE = "paid", "unpaid", "cancelled"
GENDERS = ("male", "female", "other")
DISH_STATUSES = ("available", "sold_out")
SET_STATUSES = ("active", "paused")

# Length of one booking slot and the lead time that counts a table as taken.
SLOT = dt.timedelta(hours=2)
HOLD_BEFORE = dt.timedelta(minutes=30)

# Text stamped on bookings by the lifecycle jobs (Vietnamese UI strings).
NO_SHOW_NOTE = "Lý do hủy: Quá thời gian đặt bàn, khách không đến"
CANCEL_NOTE = "Đã hủy đặt bàn"
CONFIRM_DETAIL = "Xác nhận đặt bàn - Khách đã đến"
CANCEL_DETAIL = "Hủy đặt bàn"
CREATE_DETAIL = "Đặt bàn online cho %d người"  # format argument: party size
ON_READ_EXPIRY_NOTE = "Tự động hủy do quá hạn"
FREED_NOTE_SUFFIX = " [Đã chuyển bàn về trống lúc %s]"  # format argument: dd/MM/yyyy HH:mm
AUDIT_STATUS_DETAIL = "Chuyển trạng thái từ %s sang %s"  # format arguments: old and new status
# Display text of payment statuses and methods (Vietnamese UI strings).
PAYMENT_STATUS_LABELS = {"paid": "Đã thanh toán", "unpaid": "Chưa thanh toán", "cancelled": "Đã hủy"}
PAYMENT_METHOD_LABELS = {"cash": "Tiền mặt", "bank": "Chuyển khoản"}
NO_TIER_LABEL = "Chưa có hạng"
UNKNOWN_AREA_LABEL = "Không xác định"
UNKNOWN_LABEL = "unknown"

# Entry-rule patterns: 10 or 11 ASCII digits; one '@' and a dotted domain with
# no whitespace.  ``\z`` anchors at the true end, because ``$`` would accept a
# trailing newline.
PHONE_PATTERN = r"^[0-9]{10,11}\z"
EMAIL_PATTERN = r"^[^\s@]+@[^\s@]+\.[^\s@]+\z"
CLOCK_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"


def ts(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal; casting a literal folds to a constant."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def day(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def as_datetime(value: str | dt.datetime) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def net(prefix: str = "") -> Column:
    """Net invoice amount: gross less discount plus surcharge; may be negative."""
    return (
        F.col(f"{prefix}gross")
        - F.coalesce(F.col(f"{prefix}discount"), F.lit(0))
        + F.coalesce(F.col(f"{prefix}surcharge"), F.lit(0))
    )


def in_days(column: str, first_day, last_day) -> Column:
    """Whole calendar days ``first_day..last_day`` as a half-open timestamp range.

    A bare range on the raw column (instead of ``to_date(c) between``) is what
    the Parquet reader can push down and use to skip row groups.
    """
    start = as_date(first_day)
    stop = as_date(last_day) + dt.timedelta(days=1)
    return (F.col(column) >= ts(dt.datetime.combine(start, dt.time()))) & (
        F.col(column) < ts(dt.datetime.combine(stop, dt.time()))
    )


def in_span(column: str, start, end) -> Column:
    """Raw timestamps with both ends included; a bare end date stops at midnight."""
    return (F.col(column) >= ts(as_datetime(start))) & (F.col(column) <= ts(as_datetime(end)))


def in_years(column: str, first_year: int, last_year: int) -> Column:
    """Calendar years as a timestamp range, which pushes down where ``year(c)`` does not."""
    return (F.col(column) >= ts(dt.datetime(first_year, 1, 1))) & (
        F.col(column) < ts(dt.datetime(last_year + 1, 1, 1))
    )


def month_column(column: str) -> str:
    """Name of the month partition column that a month-partitioned layout adds for ``column``."""
    return f"{column}_month"


def filter_range(df, column: str, low: dt.datetime, high: dt.datetime, high_inclusive: bool):
    """Rows with ``low <= column`` and ``column < high`` (or ``<=``), pruning month partitions.

    The range on the raw column is pushed to the Parquet reader.  When the
    table is stored partitioned by month (see ``sources.layout``), the same
    bounds on the month column let Spark skip whole partition folders.
    """
    upper = F.col(column) <= ts(high) if high_inclusive else F.col(column) < ts(high)
    cond = (F.col(column) >= ts(low)) & upper
    part = month_column(column)
    if part in df.columns:
        last = high if high_inclusive else high - dt.timedelta(microseconds=1)
        cond = cond & (F.col(part) >= day(low.date().replace(day=1))) & (F.col(part) <= day(last.date().replace(day=1)))
    return df.filter(cond)


def filter_days(df, column: str, first_day, last_day):
    """Whole calendar days ``first_day..last_day``; see :func:`filter_range`."""
    start = dt.datetime.combine(as_date(first_day), dt.time())
    stop = dt.datetime.combine(as_date(last_day) + dt.timedelta(days=1), dt.time())
    return filter_range(df, column, start, stop, False)


def filter_span(df, column: str, start, end):
    """Raw timestamps with both ends included; see :func:`filter_range`."""
    return filter_range(df, column, as_datetime(start), as_datetime(end), True)


def filter_years(df, column: str, first_year: int, last_year: int):
    """Calendar years ``first_year..last_year``; see :func:`filter_range`."""
    return filter_range(df, column, dt.datetime(first_year, 1, 1), dt.datetime(last_year + 1, 1, 1), False)


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """``part * 100 / whole`` rounded half away from zero; NULL when ``whole`` is 0."""
    return F.round(F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(20,0)")), places)


def within(column: Column, lower: Column, upper: Column) -> Column:
    return (column >= lower) & (column <= upper)


def label(column: Column, mapping: dict[str, str]) -> Column:
    """Display text for a code; unknown codes pass through unchanged."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), column), column)


def format_money(column: Column) -> Column:
    """Vietnamese digit grouping and the dong sign, e.g. ``1.234.567,5₫``."""
    grouped = F.call_function("format_number", column, F.lit("#,##0.###"))
    return F.concat(F.translate(grouped, ",.", ".,"), F.lit("₫"))


def escape_html(column: Column) -> Column:
    """Text safe to place in HTML: ampersand first, then the other markup characters."""
    out = F.replace(column, F.lit("&"), F.lit("&amp;"))
    for raw, safe in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(safe))
    return out


# Time display styles: ISO-like, day-first with minutes, and day-first date.
TIME_STYLES = {"iso": "yyyy-MM-dd HH:mm:ss", "day_minute": "dd/MM/yyyy HH:mm", "date": "dd/MM/yyyy"}


def format_time(column: Column, style: str = "iso") -> Column:
    """A timestamp as display text in one of :data:`TIME_STYLES`."""
    return F.date_format(column, TIME_STYLES[style])


def code_points(column: Column) -> Column:
    """Length in Unicode code points (Spark's ``char_length``)."""
    return F.char_length(column)


def is_phone(column: Column) -> Column:
    return column.rlike(PHONE_PATTERN)


def is_email(column: Column) -> Column:
    return column.rlike(EMAIL_PATTERN)


def is_clock_time(column: Column) -> Column:
    return column.rlike(CLOCK_PATTERN)


def rule(condition: Column, name: str) -> Column:
    """The rule's name when ``condition`` holds, else NULL (dropped by array_compact)."""
    return F.when(condition, F.lit(name))


def broken_rules(*rules: Column) -> Column:
    """Ordered list of broken rule names; empty when none."""
    return F.array_compact(F.array(*rules))


def ordered_collect(sort_keys: list[Column], payload: Column) -> Column:
    """Aggregate into an array ordered by ``sort_keys``, keeping only ``payload``.

    ``array_sort`` on a struct orders by its fields left to right, so the keys
    go first and are dropped afterwards.
    """
    keyed = F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(sort_keys)], payload.alias("_v"))
    return F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["_v"])
