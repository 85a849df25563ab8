"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL is deliberately naive, using full sorts and pairwise row comparisons. It shares no code
with the Spark operators, so tests can use it as an independent reference implementation.
"""

DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
VALUE_ORDER_DESC = (
    "aqi DESC NULLS LAST, aqi_code DESC NULLS LAST, category DESC NULLS LAST"
)
RANK_ORDER = "sort_key DESC, latitude, longitude"
MONTH_LABEL = "strftime(datetime, '%Y-%m (%B)')"


def try_cast_double(text: str) -> str:
    """Cast ``text`` to a double, or null if it is not a decimal number."""
    is_decimal = f"regexp_full_match({text}, ' *{DECIMAL} *')"
    return f"CASE WHEN {is_decimal} THEN TRY_CAST(trim({text}) AS DOUBLE) END"


def try_cast_int(text: str) -> str:
    """Cast ``text`` to an integer, or null if it is not a whole number."""
    number = try_cast_double(text)
    return f"CASE WHEN {number} % 1 = 0 THEN TRY_CAST({number} AS BIGINT) END"


def try_cast_timestamp(text: str) -> str:
    """Cast ``text`` to a timestamp, or null if it is invalid."""
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
    )
    return f"if(regexp_full_match({text}, '{pattern}'), TRY_CAST({text} AS TIMESTAMPTZ), NULL)"


def round_half_even(value: str) -> str:
    """Round half to even at five decimal places, using the value's decimal representation."""
    scaled = f"(({value})::VARCHAR::DECIMAL(30, 20) * 100000)"
    return f"(round_even({scaled}::VARCHAR::DOUBLE, 0) / 1e5)"


def percentile(percent: int, value: str = "aqi") -> str:
    """Compute the nearest-rank percentile, at ascending position ``ceil(n * percent / 100)``."""
    return f"list({value} ORDER BY {value})[(count({value}) * {percent} + 99) // 100]"


def distance(a: str, b: str) -> str:
    """Compute the haversine distance between rows ``a`` and ``b``, to the nearest metre."""
    return f"""round(2 * 6371000 * asin(least(1, sqrt(
        sin(radians({b}.latitude - {a}.latitude) / 2) ^ 2
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
        * sin(radians({b}.longitude - {a}.longitude) / 2) ^ 2))))::BIGINT"""


def expand_timeframes(source: str) -> str:
    """Emit each row with a non-null AQI twice: once for its month and once for all time."""
    return f"""(
        SELECT unnest([{MONTH_LABEL}, 'All Time']) AS timeframe, latitude, longitude, aqi
        FROM {source} WHERE aqi IS NOT NULL)"""


def score_locations(source: str, group_by: str = "timeframe") -> str:
    """Compute the map's metrics for each group and location."""
    return f"""(
        SELECT {group_by}, latitude, longitude,
            {percentile(50)} AS p50_aqi, {percentile(10)} AS p10_aqi, {percentile(1)} AS p01_aqi,
            sum(aqi) / count(*) AS avg_aqi, avg((aqi >= 80)::INT) AS share_ge80,
            count(*) AS point_count,
            p50_aqi * 100000000 + p10_aqi * 1000000 + p01_aqi * 10000
                + 100 * round(avg_aqi)::BIGINT + least(point_count, 99)
                - if(point_count < 100, 100000000000, 0) AS sort_key
        FROM {source} GROUP BY {group_by}, latitude, longitude)"""


def rank_locations(stats: str, group_by: str = "timeframe") -> str:
    """Add each location's rank within its group to ``stats``."""
    return f"""(
        SELECT *,
            row_number() OVER (PARTITION BY {group_by} ORDER BY {RANK_ORDER}) AS location_rank,
            count(*) OVER (PARTITION BY {group_by}) AS location_count,
            location_rank <= ceil(location_count * 0.25) AS is_top
        FROM {stats})"""


def geohash(precision: int) -> str:
    """Encode the row's coordinates as a geohash, one bit at a time."""

    def build_bit_expr(n: int) -> str:
        axis, extent = ("latitude", 180) if n % 2 else ("longitude", 360)
        cells = 2 ** (n // 2 + 1)
        return f"least(floor(({axis} / {extent} + 0.5) * {cells}), {cells - 1})::BIGINT % 2"

    digits = (
        " + ".join(
            f"{build_bit_expr(5 * position + n)} * {2 ** (4 - n)}" for n in range(5)
        )
        for position in range(precision)
    )
    return " || ".join(
        f"'0123456789bcdefghjkmnpqrstuvwxyz'[{digit} + 1]" for digit in digits
    )


def parsed(responses: str) -> str:
    """Parse each body's JSON entries into ``hours``, which is null for malformed bodies."""

    def is_list_of_objects(value: str) -> str:
        return f"""(coalesce(json_type({value}), 'NULL') IN ('NULL', 'ARRAY')
            AND coalesce(list_bool_and(
                [json_type(x) = 'OBJECT' FOR x IN json_extract({value}, '$[*]')]), true))"""

    return f"""(
        SELECT * EXCLUDE (doc, entries), CASE WHEN json_type(doc) = 'OBJECT'
            AND {is_list_of_objects("json_extract(doc, '$.hoursInfo')")}
            AND coalesce(list_bool_and(
                [{is_list_of_objects("json_extract(e, '$.indexes')")} FOR e IN entries]), true)
            THEN entries END AS hours
        FROM (
            SELECT *, if(json_valid(body), body, 'null')::JSON AS doc,
                json_extract(doc, '$.hoursInfo[*]') AS entries
            FROM {responses}))"""


def entries(responses: str) -> str:
    """Unnest responses to one row per entry with a valid timestamp and at least one index."""
    return f"""(
        SELECT * EXCLUDE (entry), {try_cast_timestamp("(entry ->> 'dateTime')")} AS datetime,
            json_extract(entry, '$.indexes[*]') AS indexes,
            coalesce(list_position([(i ->> 'code') FOR i IN indexes], 'uAQI'), 1) AS preferred
        FROM (
            SELECT * EXCLUDE (body, hours), unnest(hours) AS entry,
                generate_subscripts(hours, 1) - 1 AS hour_pos
            FROM {parsed(responses)})
        WHERE datetime IS NOT NULL AND len(indexes) > 0)"""


def records(responses: str) -> str:
    """Extract one typed record per valid entry."""
    return f"""(
        SELECT * EXCLUDE (indexes, preferred, hour_pos),
            {try_cast_int("(indexes[preferred] ->> 'aqi')")} AS aqi,
            indexes[preferred] ->> 'code' AS aqi_code, indexes[preferred] ->> 'category' AS category
        FROM {entries(responses)})"""


def named(objects: str) -> str:
    """Add the coordinates parsed from each object name, or nulls if the name is invalid."""
    return rf"""(
        SELECT * EXCLUDE (name),
            TRY_CAST(name.lat AS DOUBLE) AS latitude, TRY_CAST(name.lon AS DOUBLE) AS longitude
        FROM (
            SELECT *, regexp_extract(string_split(object_name, '/')[-1],
                '^({DECIMAL})_({DECIMAL})\.json$', ['lat', 'lon']) AS name
            FROM {objects}))"""


def rows_to_insert(source: str, target: str = "readings", first_by: str = "") -> str:
    """Select the deduplicated ``source`` rows that an insert-only merge would add to ``target``."""
    return f"""(
        SELECT * FROM {source} ANTI JOIN {target} USING (latitude, longitude, datetime)
        QUALIFY row_number() OVER (
            PARTITION BY latitude, longitude, datetime
            ORDER BY {first_by and first_by + ","} {VALUE_ORDER_DESC}) = 1)"""


def backfill_periods(months: str) -> str:
    """Split each ``month`` into seven-day periods, truncated at month end."""
    return f"""(
        SELECT (month + days::INT)::TIMESTAMPTZ AS period_start,
            least(month + days::INT + 6, last_day(month))::TIMESTAMPTZ + INTERVAL 86399 SECOND
                AS period_end
        FROM {months}, range(0, 31, 7) AS steps(days) WHERE month + days::INT <= last_day(month))"""


def backfill_requests(periods: str, target: str = "readings") -> str:
    """Select every point and period that is incomplete in ``target``."""
    return f"""(
        SELECT * FROM (FROM {BACKFILL_POINTS}, {periods}) ANTI JOIN (
            SELECT period_start, {ROUNDED_POINT} FROM (
                SELECT period_start, latitude, longitude
                FROM {target} JOIN {periods} ON datetime BETWEEN period_start AND period_end
                GROUP BY ALL HAVING count(*) >= 150)
        ) USING (period_start, latitude, longitude))"""


READING_COLUMNS = "latitude, longitude, datetime, aqi, aqi_code, category"
ROUNDED_POINT = f"{round_half_even('latitude')} AS latitude, {round_half_even('longitude')} AS longitude"
LISTED_LOCATIONS = (
    "(FROM locations WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"
)
BACKFILL_POINTS = f"(SELECT {ROUNDED_POINT}, min(loc_idx) AS loc_idx FROM {LISTED_LOCATIONS} GROUP BY ALL)"

STATS = score_locations(expand_timeframes("readings"))
RANKED = rank_locations(STATS)
ALL_TIME_RANKED = f"(FROM {RANKED} WHERE timeframe = 'All Time')"

HOURLY = """(
    SELECT latitude, longitude, date_trunc('hour', datetime) AS hour_start, max(aqi) AS aqi
    FROM readings WHERE aqi_code = 'uAQI' AND aqi BETWEEN 0 AND 100 GROUP BY ALL)"""

CLEAN_STAGED = f"""(
    FROM (
        SELECT * REPLACE ({try_cast_timestamp("datetime")} AS datetime, {try_cast_int("aqi")} AS aqi)
        FROM staged_records)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND datetime IS NOT NULL)"""

NAMED_OBJECTS = named("raw_archive")
USABLE_OBJECTS = f"""(
    FROM {NAMED_OBJECTS}
    WHERE starts_with(object_name, 'raw_responses/') AND latitude IS NOT NULL)"""

VALIDATED_PINS = rf"""(
    SELECT *, [
            TRY_CAST(regexp_extract(part, '^[\s\pZ\x0b\x85]*({DECIMAL})', 1) AS DOUBLE)
            FOR part IN string_split(coord_text, ',')] AS numbers,
        CASE WHEN len(numbers) IS DISTINCT FROM 2 THEN 'not_two_parts'
             WHEN numbers[1] IS NULL OR numbers[2] IS NULL THEN 'not_a_number'
             WHEN abs(numbers[1]) > 90 OR abs(numbers[2]) > 180 THEN 'out_of_range' END AS problem,
        if(problem IS NULL, numbers[1], NULL) AS latitude,
        if(problem IS NULL, numbers[2], NULL) AS longitude
    FROM map_pins)"""
VALID_PINS = f"(FROM {VALIDATED_PINS} WHERE problem IS NULL)"
