"""Reference SQL for the final results of the streaming jobs, computed over the full archive."""

from tagtable.plans.common_sql import (
    LOOKUPS,
    MUTATIONS,
    EMPTY_DEVICES,
    PARSED_LINES,
    STORED,
    normalize_feed_key,
    replay_log,
)
from tagtable.plans.lookups_sql import BULK_LOOKUP
from tagtable.plans.telemetry_sql import HOST_LOAD_WINDOWS

STREAM_TAG_MAINTENANCE = f"""
WITH {STORED}, {MUTATIONS},
by_run AS (SELECT * REPLACE (row_number() OVER (ORDER BY run_id, seq) AS pos) FROM mutations)
FROM {replay_log("stored", "by_run")}
"""

STREAM_EVENT_TIME_TAGS = f"""
WITH {MUTATIONS},
by_time AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY seen_at, seq) AS pos) FROM mutations WHERE seen_at IS NOT NULL)
FROM {replay_log(EMPTY_DEVICES, "by_time")}
"""

STREAM_FEED_VOLUME = """
SELECT provider, to_timestamp(floor(epoch_us(seen_at) / 3600000000) * 3600) AS window_start, count(*) AS n_records,
       count(*) FILTER (epoch_us(started_at) - epoch_us(seen_at) > 86400000000) AS n_late,
       count(*) FILTER (coalesce(did, '') = '') AS n_without_did
FROM (SELECT DISTINCT * FROM tag_feed WHERE seen_at IS NOT NULL) JOIN load_runs USING (run_id) GROUP BY ALL
"""

STREAM_HOST_LOAD_WINDOWS = HOST_LOAD_WINDOWS

STREAM_LATENCY_WINDOWS = f"""
WITH {LOOKUPS}
SELECT coalesce(host, 'none') AS host, to_timestamp((floor(epoch_us(ts) / 20000000) - back) * 20) AS window_start,
       count(*) AS n_requests, count(*) FILTER (NOT ok) AS n_failed, avg(ms) AS mean_ms, max(ms) AS max_ms
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM lookups) GROUP BY ALL
"""

STREAM_FAILURE_BURSTS = f"""
WITH {LOOKUPS},
failures AS (SELECT coalesce(host, 'none') AS host, ts, request_id, session_id FROM lookups WHERE NOT ok),
spaced AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY host ORDER BY ts, request_id)) AS gap FROM failures),
numbered AS (
    SELECT *, count(*) FILTER (gap > 10000000) OVER (PARTITION BY host ORDER BY ts, request_id) AS burst FROM spaced)
SELECT host, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_failed, count(DISTINCT session_id) AS n_sessions
FROM numbered GROUP BY host, burst
"""

STREAM_JSON_INGEST = f"""
WITH {PARSED_LINES}
SELECT {normalize_feed_key("did")} AS did, string_split(tags, ',') AS tag, os FROM parsed_lines WHERE reason IS NULL
"""

STREAM_ID_LOOKUP = f"SELECT * EXCLUDE (n_tags) FROM ({BULK_LOOKUP})"
