"""DuckDB SQL equivalents of the queries in ``airlattice.queries.ingest``."""

from airlattice.queries.common_sql import (
    BACKFILL_POINTS,
    LISTED_LOCATIONS,
    READING_COLUMNS,
    backfill_periods,
    backfill_requests,
    rows_to_insert,
    parsed,
    records,
)


def _last_attempts(max_attempts: int, responses: str = "service_replies") -> str:
    return f"""(
        SELECT * FROM (
            SELECT *, row_number() OVER request AS attempts,
                count(*) FILTER (coalesce(http_status, 0) NOT IN (429, 503, 504)) OVER (
                    request ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended_before
            FROM {responses}
            WINDOW request AS (
                PARTITION BY latitude, longitude, period_start, period_end ORDER BY reply_id))
        WHERE ended_before = 0 AND attempts <= {max_attempts}
        QUALIFY attempts = max(attempts) OVER (
            PARTITION BY latitude, longitude, period_start, period_end))"""


def _successful_requests(requests: str, max_attempts: int) -> str:
    return f"""(
        SELECT asked.*, body
        FROM {requests} asked
        JOIN {_last_attempts(max_attempts)} USING (latitude, longitude, period_start, period_end)
        WHERE http_status = 200)"""


def _failed_requests(job_name: str, requests: str, max_attempts: int) -> str:
    responses = f"""(FROM {requests} LEFT JOIN {_last_attempts(max_attempts)}
        USING (latitude, longitude, period_start, period_end))"""
    return f"""(
        SELECT '{job_name}' AS job_name, period_start, latitude, longitude,
            CASE WHEN reply_id IS NULL THEN 'unanswered'
                 WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
                 WHEN hours IS NULL THEN 'bad_body' END AS reason, reply_id, http_status
        FROM {parsed(responses)} WHERE reason IS NOT NULL)"""


def _weekly_requests(run_dates: str) -> str:
    return f"""(
        SELECT DISTINCT as_of, latitude, longitude,
            TIMESTAMPTZ '2024-03-25 23:59:59Z' AS period_start,
            TIMESTAMPTZ '2024-03-31 23:59:59Z' AS period_end
        FROM {run_dates} JOIN {LISTED_LOCATIONS} ON loc_idx % 4 = week(as_of) % 4)"""


_LAST_WEEK_REQUESTS = _weekly_requests("(SELECT DATE '2024-03-31' AS as_of)")
_FEBRUARY_PERIODS = backfill_periods("(SELECT DATE '2024-02-01' AS month)")

WEEKLY_INGEST = f"SELECT {READING_COLUMNS} FROM {rows_to_insert(records(_successful_requests(_LAST_WEEK_REQUESTS, 5)))}"

BACKFILL_MONTH = f"""
SELECT {READING_COLUMNS} FROM {rows_to_insert(records(_successful_requests(backfill_requests(_FEBRUARY_PERIODS), 10)))}"""

INGEST_RUN_COUNTS = f"""
WITH asked AS {backfill_requests(_FEBRUARY_PERIODS)}, archived AS {_successful_requests("asked", 10)},
clean AS {records("archived")}
SELECT (SELECT count(*) FROM {BACKFILL_POINTS}, {_FEBRUARY_PERIODS}) - count(*) AS skipped,
    count(*) AS requests, (SELECT count(*) FROM archived) AS succeeded,
    (SELECT count(*) FROM (SELECT unnest(hours) AS entry FROM {parsed("archived")})
     WHERE (entry ->> 'dateTime') <> '' AND json_array_length(entry, '$.indexes') > 0
    ) AS parsed_rows,
    (SELECT count(*) FROM clean) AS cleaned_rows,
    (SELECT count(*) FROM {rows_to_insert("clean")}) AS inserted_rows
FROM asked"""

QUARANTINE_BAD_RESPONSES = f"""
{_failed_requests("weekly", _LAST_WEEK_REQUESTS, 5)} UNION ALL {_failed_requests("backfill", backfill_requests(_FEBRUARY_PERIODS), 10)}"""

BACKFILL_RESUME_AFTER_STOP = f"""
WITH periods AS {_FEBRUARY_PERIODS},
planned AS {backfill_requests("periods")},
before_stop AS (FROM planned WHERE period_start < '2024-02-15'),
replayed AS {rows_to_insert(records(_successful_requests("before_stop", 10)), first_by="period_start")},
updated AS (FROM readings UNION ALL SELECT {READING_COLUMNS} FROM replayed),
again AS {backfill_requests("periods", "updated")},
rerun AS {rows_to_insert(records(_successful_requests("again", 10)), "updated", first_by="period_start")}
SELECT period_start,
    (SELECT count(*) FROM planned WHERE period_start = p.period_start) AS planned_requests,
    (SELECT count(*) FROM replayed WHERE period_start = p.period_start) AS replayed_rows,
    (SELECT count(*) FROM again WHERE period_start = p.period_start) AS rerun_requests,
    (SELECT count(*) FROM rerun WHERE period_start = p.period_start) AS rerun_rows
FROM periods p"""

WEEKLY_ROTATION_CYCLE = f"""
WITH runs AS (SELECT DATE '2024-03-10' + 7 * week::INT AS as_of FROM range(4) AS weeks(week)),
asked AS {_weekly_requests("runs")},
archived AS {_successful_requests("asked", 5)},
inserted AS {rows_to_insert(records("archived"), first_by="as_of")}
SELECT as_of, (week(as_of) % 4)::INT AS rotation_group,
    (SELECT count(*) FROM asked WHERE as_of = r.as_of) AS requests,
    (SELECT count(*) FROM archived WHERE as_of = r.as_of) AS succeeded,
    (SELECT count(*) FROM inserted WHERE as_of = r.as_of) AS inserted_rows,
    (SELECT count(DISTINCT (latitude, longitude)) FROM archived WHERE as_of <= r.as_of)
        AS archived_total
FROM runs r"""

FETCH_HISTORY = f"""
SELECT latitude, longitude, period_start, period_end, attempts::INT AS attempts, reply_id,
    http_status,
    CASE WHEN http_status = 200 THEN 'ok' WHEN http_status IN (429, 503, 504) THEN 'exhausted'
         ELSE 'failed' END AS outcome,
    CASE WHEN http_status = 200 THEN strlen(body) END AS body_bytes
FROM {_last_attempts(5)}"""

FAILED_REQUEST_BACKLOG = f"""
SELECT latitude, longitude, period_start, period_end,
    if(http_status IN (429, 503, 504), 'exhausted', 'failed') AS outcome, http_status,
    coalesce(body, 'HTTP ' || http_status, 'no reply') AS error
FROM {_last_attempts(10)} WHERE http_status IS DISTINCT FROM 200"""

ARCHIVE_RAW_RESPONSES = """
SELECT period_start, latitude, longitude,
    'raw_responses/' || strftime(period_start, '%Y-%m-%dT%H-%M-%SZ') AS folder,
    reply_id, sha256(body) AS body_sha256
FROM service_replies WHERE http_status = 200
QUALIFY row_number() OVER (
    PARTITION BY period_start, latitude, longitude ORDER BY replied_at DESC, reply_id DESC) = 1"""

MIRROR_ARCHIVE_FILES = """
WITH files AS (
    SELECT 'raw_responses/' || strftime(period_start, '%Y-%m-%dT%H-%M-%SZ') AS folder,
        latitude, longitude, last(coalesce(body, '') ORDER BY replied_at, reply_id) AS due,
        last(coalesce(body, '') ORDER BY replied_at, reply_id)
            FILTER (replied_at < TIMESTAMPTZ '2024-04-02 12:00:00Z') AS found
    FROM service_replies WHERE http_status = 200 GROUP BY ALL)
SELECT folder, latitude, longitude,
    CASE WHEN found IS NULL THEN 'missing' WHEN found = due THEN 'current' ELSE 'outdated' END
        AS state,
    strlen(found) AS found_bytes, strlen(due) AS due_bytes
FROM files"""

RETRY_BACKLOG = f"""
WITH first_run AS {_last_attempts(5)},
backlog AS (FROM {parsed("first_run")} WHERE http_status IS DISTINCT FROM 200 OR hours IS NULL),
unused AS (
    SELECT later.* FROM service_replies later
    JOIN backlog USING (latitude, longitude, period_start, period_end)
    WHERE later.reply_id > backlog.reply_id),
recovered AS (FROM {_last_attempts(10, "unused")} WHERE http_status = 200),
updated AS (
    FROM readings UNION ALL
    SELECT {READING_COLUMNS} FROM {records("(FROM first_run WHERE http_status = 200)")})
SELECT {READING_COLUMNS} FROM {rows_to_insert(records("recovered"), "updated")}"""
