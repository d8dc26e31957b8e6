"""Business measures defined once: GBV, realized revenue, cancellation, bands.

Gross booking value (GBV) is the price of FINISHED and BOOKED orders; realized
revenue is the price of FINISHED orders; an order is cancelled when its status
is CANCELLED. Statuses are compared after staging's trim and upper-casing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Staged order statuses that carry meaning.
FINISHED = "FINISHED"
BOOKED = "BOOKED"
CANCELLED = "CANCELLED"
QUALIFYING_STATUSES = (FINISHED, BOOKED)

# Aircraft size bands by seat count: (inclusive upper bound, band name).
SIZE_BANDS = ((20, "Private jet"), (100, "Regional"), (220, "Narrow-body"))
LARGEST_SIZE_BAND = "Wide-body"

# Default seat price band edges in EUR.
DEFAULT_PRICE_EDGES = (0, 100, 250, 500, 1000)

EARTH_RADIUS_KM = 6371.0

PRICE_TYPE = T.DecimalType(18, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross_booking_value(status: Column | str = "order_status", price: Column | str = "price_eur") -> Column:
    """Price when the status is FINISHED or BOOKED, else 0; NULL price stays NULL."""
    return F.when(_col(status).isin(*QUALIFYING_STATUSES), _col(price)).otherwise(
        F.lit(0).cast(PRICE_TYPE)
    ).cast(PRICE_TYPE)


def realized_revenue(status: Column | str = "order_status", price: Column | str = "price_eur") -> Column:
    """Price when the status is FINISHED, else 0; NULL price stays NULL."""
    return F.when(_col(status) == F.lit(FINISHED), _col(price)).otherwise(
        F.lit(0).cast(PRICE_TYPE)
    ).cast(PRICE_TYPE)


def cancelled_flag(status: Column | str = "order_status") -> Column:
    """1 when the status is CANCELLED, else 0 (NULL and unknown statuses give 0)."""
    return F.when(_col(status) == F.lit(CANCELLED), F.lit(1)).otherwise(F.lit(0)).cast("int")


def status_count(status_value: str, status: Column | str = "order_status") -> Column:
    """Aggregate: number of rows with the given status."""
    return F.count_if(_col(status) == F.lit(status_value))


def safe_ratio(numerator: Column, denominator: Column, default: Column | None = None) -> Column:
    """``numerator / denominator`` as a double when the denominator is positive, else ``default``."""
    ratio = F.when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
    return ratio if default is None else ratio.otherwise(default)


def size_band(seats: Column | str = "max_seats") -> Column:
    """Size band by seats; NULL seats fall through to the largest band."""
    seats = _col(seats)
    expr = None
    for upper, name in SIZE_BANDS:
        expr = F.when(seats <= upper, F.lit(name)) if expr is None else expr.when(seats <= upper, F.lit(name))
    return expr.otherwise(F.lit(LARGEST_SIZE_BAND))


def price_band_labels(edges: Sequence[float]) -> list[tuple[str, int]]:
    """Band labels and their order for ascending ``edges``: '<a', '[a,b)', ..., '>=z'."""
    edges = list(edges)
    if not edges or any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError("price band edges must be a non-empty ascending sequence")
    names = [f"<{_edge_text(edges[0])}"]
    names += [f"[{_edge_text(a)},{_edge_text(b)})" for a, b in zip(edges, edges[1:])]
    names.append(f">={_edge_text(edges[-1])}")
    return [(n, i) for i, n in enumerate(names)]


def _edge_text(edge: float) -> str:
    return str(int(edge)) if float(edge).is_integer() else repr(float(edge))


def price_band(price: Column | str = "price_eur", edges: Sequence[float] = DEFAULT_PRICE_EDGES) -> tuple[Column, Column]:
    """(band label, band order) for a price; both NULL when the price is NULL."""
    price = _col(price)
    labels = price_band_labels(edges)
    edges = list(edges)
    label = F.when(price < F.lit(edges[0]), F.lit(labels[0][0]))
    order = F.when(price < F.lit(edges[0]), F.lit(0))
    for i, (a, b) in enumerate(zip(edges, edges[1:]), start=1):
        cond = (price >= F.lit(a)) & (price < F.lit(b))
        label = label.when(cond, F.lit(labels[i][0]))
        order = order.when(cond, F.lit(i))
    last = len(labels) - 1
    label = label.when(price >= F.lit(edges[-1]), F.lit(labels[last][0]))
    order = order.when(price >= F.lit(edges[-1]), F.lit(last))
    return label, order.cast("int")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def haversine_km_py(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Plain-Python haversine, for checking the column version."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(a)))
