"""Coordinates, distances, geohashes and map tiles."""

EARTH_RADIUS_M = 6_371_000
COORDINATE_PLACES = 5

# The base-32 alphabet used by Spark's conv, and the standard geohash alphabet in the same order.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"


def is_valid_coordinate(
    latitude: str = "latitude", longitude: str = "longitude"
) -> str:
    """Check whether a coordinate pair is within the valid range (inclusive)."""
    return f"(abs({latitude}) <= 90 AND abs({longitude}) <= 180)"


def round_coordinate(value: str, places: int = COORDINATE_PLACES) -> str:
    """Round half to even. Most values are already rounded and skip the slow decimal arithmetic."""
    is_rounded = f"rint({value} * 1e{places}) / 1e{places} = {value}"
    return f"if({is_rounded}, {value}, bround({value}, {places})) + 0d"


def haversine_distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return the haversine distance in metres."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + "
        f"cos(radians({lat_a})) * cos(radians({lat_b})) * "
        f"pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return f"({2 * EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1d))))"


def round_to_metres(distance: str) -> str:
    """Round a distance half up to whole metres."""
    return f"floor({distance} + 0.5d)"


def geohash_row(latitude: str, precision: int) -> str:
    """Return the geohash row index, south to north. Boundary points fall in the northern cell."""
    return _axis_cell_index(latitude, 180, bits=5 * precision // 2)


def geohash_column(longitude: str, precision: int) -> str:
    """Return the geohash column index, west to east. Boundary points fall in the eastern cell."""
    return _axis_cell_index(longitude, 360, bits=(5 * precision + 1) // 2)


def encode_geohash(row: str, column: str, precision: int | str) -> str:
    """Encode a cell as a geohash. Group by row and column first, as they are much cheaper."""
    # Parsing binary digits as base 4 spreads them over alternate bits, to interleave the indices.
    row_bits, column_bits = (
        f"bigint(conv(bin({axis}), 4, 10))" for axis in (row, column)
    )
    interleaved = f"shiftleft({row_bits}, {precision} % 2) + shiftleft({column_bits}, 1 - {precision} % 2)"
    digits = f"lpad(conv(string({interleaved}), 10, 32), {precision}, '0')"
    return f"translate({digits}, '{_BASE32_DIGITS}', '{_GEOHASH_DIGITS}')"


def geohash(latitude: str, longitude: str, precision: int) -> str:
    """Return the standard base-32 geohash with ``precision`` characters (1 to 12)."""
    return encode_geohash(
        geohash_row(latitude, precision),
        geohash_column(longitude, precision),
        precision,
    )


def tile_x(longitude: str, zoom: str) -> str:
    """Return the column index of a Web Mercator tile."""
    return _tile_index(f"({longitude} + 180) / 360", zoom)


def tile_y(latitude: str, zoom: str) -> str:
    """Return the row index of a Web Mercator tile."""
    # Spark's asinh loses all precision for large negative arguments, so use its symmetry.
    northing = f"signum({latitude}) * asinh(abs(tan(radians({latitude}))))"
    return _tile_index(f"(1 - {northing} / pi()) / 2", zoom)


def _axis_cell_index(degrees: str, extent: int, bits: int) -> str:
    midpoint = 2 ** (bits - 1)
    offset = f"floor({degrees} / {extent / 2**bits!r}d)"
    return f"(greatest(least({offset}, {midpoint - 1}), {-midpoint}) + {midpoint})"


def _tile_index(fraction: str, zoom: str) -> str:
    tile_count = f"shiftleft(1, {zoom})"
    return (
        f"int(greatest(least(floor({tile_count} * ({fraction})), {tile_count} - 1), 0))"
    )
