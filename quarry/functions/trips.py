"""Derived trip columns and the validity rule of the silver layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(pickup: str | Column = "tpep_pickup_datetime",
                     dropoff: str | Column = "tpep_dropoff_datetime") -> Column:
    """Signed drop-off minus pick-up in minutes, rounded to 2 places, halves away from zero.

    The difference is taken in microseconds so fractions of a second are kept.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(pickup), _col(dropoff))
    return F.round(micros / F.lit(60_000_000.0), 2)


def fare_category(fare: str | Column = "fare_amount") -> Column:
    """'High' above 50, 'Medium' above 20, otherwise (null included) 'Low'."""
    fare = _col(fare)
    return F.when(fare > 50, "High").when(fare > 20, "Medium").otherwise("Low")


def trip_date(pickup: str | Column = "tpep_pickup_datetime") -> Column:
    """Calendar date of the pick-up."""
    return F.to_date(_col(pickup))


def is_valid_trip(distance: str | Column = "trip_distance", fare: str | Column = "fare_amount") -> Column:
    """Silver keeps a trip when distance and fare are both strictly positive.

    A null in either makes the predicate null, so the row is dropped by ``where``.
    """
    return (_col(distance) > 0) & (_col(fare) > 0)


def reject_reason(distance: str | Column = "trip_distance", fare: str | Column = "fare_amount") -> Column:
    """Why a row fails :func:`is_valid_trip`; null for rows that pass."""
    distance, fare = _col(distance), _col(fare)
    return (
        F.when(~F.coalesce(distance > 0, F.lit(False)), "distance_not_positive")
        .when(~F.coalesce(fare > 0, F.lit(False)), "fare_not_positive")
    )
