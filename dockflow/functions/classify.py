"""Station classes, messages, labels and marker styles, as the two map views show them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only status that counts as open; compared exactly (case and spaces matter).
ACTIVE_STATUS = "Active"

# Default stock thresholds of the bar view.
MIN_BIKES = 3
MIN_DOCKS = 2

# Circle view colours per availability state (fill; stroke differs only for ok).
CIRCLE_FILL = {"closed": "black", "empty": "red", "full": "dodgerblue", "ok": "green"}
CIRCLE_STROKE = {"closed": "black", "empty": "red", "full": "dodgerblue", "ok": "black"}
# Bar view colours per stock alert.
BAR_FILL = {"closed": "black", "low_bikes": "red", "low_docks": "DodgerBlue", "ok": "green"}
BAR_STROKE = "gray"
# Circle text for a closed station: the Font Awesome minus-circle glyph U+F056.
CLOSED_GLYPH = "\uf056"
# Marker size scale maxima (pixels at 100 percent).
CIRCLE_MAX_SIZE = 23
BAR_MAX_SIZE = 40
# Messages for an empty and a full station.
NO_BIKES_MESSAGE = "NO BIKES!"
NO_DOCKS_MESSAGE = "NO FREE DOCKS!"


def is_active(status: Column) -> Column:
    """True when the status is exactly ``Active``; null status is not active."""
    return F.coalesce(status == F.lit(ACTIVE_STATUS), F.lit(False))


def availability_state(status: Column, bikes: Column, docks: Column) -> Column:
    """closed / empty / full / ok, first match wins, from raw counts."""
    return (
        F.when(~is_active(status), F.lit("closed"))
        .when(bikes == 0, F.lit("empty"))
        .when(docks == 0, F.lit("full"))
        .otherwise(F.lit("ok"))
    )


def stock_alert(status: Column, bikes: Column, docks: Column,
                min_bikes: int = MIN_BIKES, min_docks: int = MIN_DOCKS) -> Column:
    """closed / low_bikes / low_docks / ok, first match wins."""
    return (
        F.when(~is_active(status), F.lit("closed"))
        .when(bikes < min_bikes, F.lit("low_bikes"))
        .when(docks < min_docks, F.lit("low_docks"))
        .otherwise(F.lit("ok"))
    )


def fill_message(pct_full: Column) -> Column:
    """'NO BIKES!' at 0, 'NO FREE DOCKS!' at 100, '<pct>% full' for 1-99, else ''."""
    return (
        F.when(pct_full == 0, F.lit(NO_BIKES_MESSAGE))
        .when(pct_full == 100, F.lit(NO_DOCKS_MESSAGE))
        .when((pct_full >= 1) & (pct_full <= 99), F.concat(pct_full.cast("string"), F.lit("% full")))
        .otherwise(F.lit(""))
    )


def station_label(name: Column, status: Column, bikes: Column, docks: Column, pct_full: Column) -> Column:
    """Tooltip text: counts for an open station, its status for a closed one."""
    open_label = F.concat(
        name, F.lit("<br>"), fill_message(pct_full), F.lit("<br>"),
        bikes.cast("string"), F.lit(" bikes | "), docks.cast("string"), F.lit(" docks<br>"),
    )
    closed_label = F.concat(name, F.lit("<br/>"), status)
    return F.when(is_active(status), open_label).otherwise(closed_label)


def lookup(key: Column, table: dict[str, str]) -> Column:
    """Map a class column to a style value from a small literal table."""
    expr = None
    for k, v in table.items():
        expr = (F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v)))
    return expr


def scaled_size(pct_full: Column, max_size: int) -> Column:
    """Linear, unclamped scale of percent full to 0..max_size; null stays null."""
    return pct_full.cast("double") * F.lit(float(max_size)) / F.lit(100.0)


def summary_text(active: Column, bikes: Column, docks: Column, total_docks: Column) -> Column:
    """The side panel's one line of totals."""
    return F.concat(
        F.lit("Active stations: "), active.cast("string"),
        F.lit(" | bikes: "), bikes.cast("string"),
        F.lit(" | docks: "), docks.cast("string"),
        F.lit(" | total docks: "), total_docks.cast("string"),
    )
