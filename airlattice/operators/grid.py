"""A global spatial grid with roughly constant cell size at all latitudes."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airlattice.functions.geo import EARTH_RADIUS_M, is_valid_coordinate

# Tolerance for floating-point error and for distances rounded to whole metres.
_MARGIN_M = 1

PATCHES = 1024
_PATCH_CELLS = 32


@dataclass(frozen=True)
class Grid:
    """A grid of latitude bands, each split into cells at most ``side_m`` high and wide."""

    side_m: float

    @classmethod
    def for_search(cls, radius_m: int) -> "Grid":
        """Create a grid on which a circle of this radius overlaps about 3x3 cells."""
        return cls(radius_m + _MARGIN_M)

    @classmethod
    def for_linking(cls, radius_m: int) -> "Grid":
        """Create a grid on which any two points in a cell are within this radius of each other."""
        return cls(radius_m / math.sqrt(2))

    @property
    def cell_count(self) -> int:
        """An upper bound on cell ids."""
        return (math.floor(180 / self._step) + 1) * self._most_columns

    def locate(self, points: DataFrame) -> DataFrame:
        """Add each point's ``cell`` id, dropping points with invalid coordinates."""
        band = self._band("latitude")
        cell = self._cell(
            band, self._column("longitude", self._columns(band)), self._columns(band)
        )
        return points.where(is_valid_coordinate()).selectExpr("*", f"{cell} AS cell")

    def cover(self, points: DataFrame, radius_m: float) -> DataFrame:
        """Explode each point to one row per ``cell`` that may hold points within ``radius_m``."""
        angle = (radius_m + _MARGIN_M) / EARTH_RADIUS_M
        lat_delta = f"{math.degrees(angle)!r}d"
        south = self._band(f"greatest(latitude - {lat_delta}, -90)")
        north = self._band(f"least(latitude + {lat_delta}, 90)")
        lon_delta = f"degrees(asin({math.sin(angle)!r}d / cos(radians(latitude))))"
        west = self._column("longitude - _width", "_columns")
        east = self._column("longitude + _width", "_columns")
        capped_column_range = f"sequence({west}, least({east}, {west} + _columns - 1))"
        return (
            points.where(is_valid_coordinate())
            .selectExpr(
                "*", f"if(abs(latitude) + {lat_delta} < 90, {lon_delta}, 180) AS _width"
            )
            .selectExpr("*", f"explode(sequence({south}, {north})) AS _band")
            .selectExpr("*", f"{self._columns('_band')} AS _columns")
            .selectExpr("*", f"explode({capped_column_range}) AS _at")
            .selectExpr(
                *points.columns, f"{self._cell('_band', '_at', '_columns')} AS cell"
            )
        )

    def patch(self, cell: str = "cell") -> str:
        """Return SQL hashing a cell to one of ``PATCHES`` buckets, usually shared by neighbours."""
        row = f"{cell} div {self._most_columns}"
        column = f"{cell} % {self._most_columns}"
        return f"pmod(hash({row} div {_PATCH_CELLS}, {column} div {_PATCH_CELLS}), {PATCHES})"

    @property
    def _step(self) -> float:
        return math.degrees(self.side_m / EARTH_RADIUS_M)

    @property
    def _most_columns(self) -> int:
        return math.ceil(360 / self._step)

    def _band(self, latitude: str) -> str:
        return f"floor(({latitude} + 90) / {self._step!r}d)"

    def _columns(self, band: str) -> str:
        step = self._step
        min_abs_latitude = (
            f"greatest(abs(({band} + 0.5d) * {step!r}d - 90) - {step / 2!r}d, 0)"
        )
        return f"greatest(ceil(cos(radians({min_abs_latitude})) * {360 / step!r}d), 1)"

    def _column(self, longitude: str, column_count: str) -> str:
        return f"floor(({longitude} + 180) / 360 * {column_count})"

    def _cell(self, band: str, column: str, column_count: str) -> str:
        return f"{band} * {self._most_columns} + pmod({column}, {column_count})"
