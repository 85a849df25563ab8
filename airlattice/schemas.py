"""Table schemas, key columns and air quality index constants."""

# Locations have no surrogate ID. The exact coordinate pair is the natural key.
LOCATION = ("latitude", "longitude")
READING_KEY = (*LOCATION, "datetime")
READING_VALUES = ("aqi", "aqi_code", "category")
REQUEST_KEY = (*LOCATION, "period_start", "period_end")

# The main index ranges from 0 to 100, and higher is better. Local indexes use other scales.
MAIN_INDEX = "uAQI"
MAIN_INDEX_MAX = 100
POOR_AQI_THRESHOLD = 50
EXCELLENT_AQI_THRESHOLD = 80

ALL_TIME = "All Time"

READINGS = (
    "latitude double, longitude double, datetime timestamp, "
    "aqi bigint, aqi_code string, category string"
)
LOCATIONS = "loc_idx bigint, latitude double, longitude double, place_name string"
LOCATION_FILES = "file_name string, csv_text string, uploaded_at timestamp"
RAW_ARCHIVE = "object_name string, body string, updated_at timestamp"
SERVICE_REPLIES = (
    "reply_id bigint, latitude double, longitude double, period_start timestamp, "
    "period_end timestamp, http_status int, body string, latency_ms bigint, replied_at timestamp"
)
STAGED_RECORDS = (
    "run_id bigint, latitude double, longitude double, datetime string, aqi string, "
    "aqi_code string, category string, received_at timestamp"
)
MAP_PINS = "pin_id bigint, coord_text string, timeframe string, top_percent int, pinned_at timestamp"
JOB_RUNS = (
    "run_id bigint, job_name string, as_of timestamp, month_text string, "
    "month_offset int, day_count int"
)
