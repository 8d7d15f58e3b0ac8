"""Angles and Cartesian directions. Angles are radians."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_PI = 2.0 * math.pi


def _c(c: Column | str | float) -> Column:
    if isinstance(c, str):
        return F.col(c)
    if isinstance(c, (int, float)):
        return F.lit(float(c))
    return c


def spherical_to_cartesian(zen: Column | str, azi: Column | str, r: Column | str | float = 1.0) -> tuple[Column, Column, Column]:
    """x = r·sin(zen)·cos(azi), y = r·sin(zen)·sin(azi), z = r·cos(zen)."""
    zen, azi, r = _c(zen), _c(azi), _c(r)
    return (r * F.sin(zen) * F.cos(azi), r * F.sin(zen) * F.sin(azi), r * F.cos(zen))


def cartesian_to_angles(x: Column | str, y: Column | str, z: Column | str) -> tuple[Column, Column]:
    """Zenith acos(z/|v|) and azimuth atan2(y, x) taken in [0, 2π). The zero vector has no zenith (null)."""
    x, y, z = _c(x), _c(y), _c(z)
    norm = F.sqrt(x * x + y * y + z * z)
    zen = F.acos(F.try_divide(z, norm))
    a = F.atan2(y, x)
    azi = F.when(a < 0, a + F.lit(TWO_PI)).otherwise(a)
    return zen, azi
