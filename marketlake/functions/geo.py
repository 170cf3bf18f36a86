"""Geospatial expressions for latitude and longitude in degrees."""

from __future__ import annotations

EARTH_RADIUS_KM = 6371


def is_valid_coordinate(lat: str, lng: str) -> str:
    return f"(abs({lat}) <= 90 AND abs({lng}) <= 180)"


def great_circle_km(from_lat: str, from_lng: str, to_lat: str, to_lng: str) -> str:
    """Return the haversine distance in km, or null if any coordinate is null."""
    haversine = (
        f"(pow(sin(radians({to_lat} - {from_lat}) / 2), 2)"
        f" + cos(radians({from_lat})) * cos(radians({to_lat})) * pow(sin(radians({to_lng} - {from_lng}) / 2), 2))"
    )
    return f"(2 * {EARTH_RADIUS_KM} * atan2(sqrt({haversine}), sqrt(abs(1 - {haversine}))))"
