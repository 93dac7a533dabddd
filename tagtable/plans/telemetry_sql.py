"""SQL equivalents of the reports on the lookup client's logs."""

from tagtable.plans.common_sql import LOOKUPS, STORED

LATENCY_SUMMARY = f"""
WITH {LOOKUPS}
SELECT session_id, count(*) AS n_requests, count(*) FILTER (NOT ok) AS n_failed,
       (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS span_s, avg(ms) AS mean_ms, max(ms) AS max_ms,
       quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.95) AS p95_ms, quantile_cont(ms, 0.99) AS p99_ms
FROM lookups GROUP BY session_id
"""

LATENCY_BY_SET_SIZE = f"""
WITH {LOOKUPS}, {STORED}
SELECT CASE WHEN stored.did IS NULL THEN 'missing' WHEN tag IS NULL THEN '0' WHEN len(tag) < 10 THEN '1-9'
            WHEN len(tag) < 100 THEN '10-99' WHEN len(tag) < 1000 THEN '100-999' ELSE '1000+' END AS size_band,
       count(*) AS n_requests, count(DISTINCT did) AS n_ids, count(*) FILTER (NOT ok) AS n_failed,
       avg(ms) AS mean_ms, max(ms) AS max_ms
FROM lookups LEFT JOIN stored USING (did) GROUP BY size_band
"""

_SAMPLES = "samples AS (SELECT DISTINCT *, connections::BIGINT * max_per_connection AS max_load FROM host_samples)"

LATENCY_UNDER_LOAD = f"""
WITH {LOOKUPS}, {_SAMPLES},
banded AS (
    SELECT *, coalesce((
        SELECT CASE WHEN max_load > 0 THEN least(9, greatest(0, 10::BIGINT * in_flight // max_load)) END
        FROM samples s
        WHERE s.session_id = l.session_id AND s.host = l.host AND epoch_us(l.ts) - epoch_us(s.ts) BETWEEN 0 AND 10000000
        ORDER BY s.ts DESC, sample_id DESC LIMIT 1), -1)::INT AS load_band
    FROM lookups l WHERE host IS NOT NULL)
SELECT host, load_band, count(*) AS n_requests, count(*) FILTER (NOT ok) AS n_failed, avg(ms) AS mean_ms
FROM banded GROUP BY ALL
"""

HOST_SATURATION_EPISODES = f"""
WITH {_SAMPLES},
judged AS (SELECT *, max_load > 0 AND 5::HUGEINT * in_flight >= 4::HUGEINT * max_load AS is_full FROM samples),
linked AS (
    SELECT *,
           coalesce(lag(is_full) OVER pool
                    AND epoch_us(ts) - epoch_us(lag(ts) OVER pool) <= 10000000, false) AS follows
    FROM judged WINDOW pool AS (PARTITION BY session_id, host ORDER BY ts, sample_id)),
numbered AS (
    SELECT *, count(*) FILTER (NOT follows) OVER (PARTITION BY session_id, host ORDER BY ts, sample_id) AS episode
    FROM linked WHERE is_full)
SELECT first(sample_id ORDER BY ts, sample_id) AS first_sample_id, session_id, host, min(ts) AS started_at,
       max(ts) AS ended_at, count(*) AS n_samples, max(in_flight) AS peak_in_flight
FROM numbered GROUP BY session_id, host, episode
"""

HOST_LOAD_WINDOWS = f"""
WITH {_SAMPLES}
SELECT host, to_timestamp(floor(epoch_us(ts) / 5000000) * 5) AS window_start, connections, in_flight, max_load
FROM samples QUALIFY row_number() OVER (PARTITION BY host, window_start ORDER BY ts DESC, sample_id DESC) = 1
"""
