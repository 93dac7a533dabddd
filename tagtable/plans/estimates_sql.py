"""Reference SQL that computes exact baselines for the approximate queries."""

from tagtable.plans.common_sql import LOOKUPS, RECORDS, REQUESTS, normalize_feed_key

EXACT_TAG_REACH = f"""
WITH {RECORDS}
SELECT tag, count(DISTINCT did) AS approx_devices
FROM (SELECT did, unnest(tag) AS tag FROM records WHERE op IN ('append', 'overwrite')) GROUP BY tag
"""

EXACT_ROLLING_DEVICES = f"""
WITH {RECORDS},
seen AS (
    SELECT DISTINCT did, make_timestamp(epoch_us(seen_at))::DATE AS seen_day FROM records WHERE seen_at IS NOT NULL)
SELECT seen_day, count(*) AS approx_day,
       (SELECT count(DISTINCT did) FROM seen WHERE today.seen_day - seen_day BETWEEN 0 AND 6) AS approx_week
FROM seen today GROUP BY seen_day
"""

EXACT_LIST_OVERLAP = f"""
WITH {REQUESTS}, lists AS (SELECT list_name, list(DISTINCT did) AS ids FROM requests GROUP BY list_name)
SELECT a.list_name AS list_a, b.list_name AS list_b, len(list_distinct(a.ids || b.ids)) AS approx_union,
       len(list_intersect(a.ids, b.ids)) AS approx_shared
FROM lists a JOIN lists b ON a.list_name < b.list_name
"""

EXACT_KEY_RECORDS = f"SELECT {normalize_feed_key('did')} AS key, count(*) AS n_records FROM tag_feed WHERE did <> '' GROUP BY key"

EXACT_KEY_PRESENCE = f"""
WITH {REQUESTS} SELECT DISTINCT did, did IN (SELECT did FROM device_tags) AS stored FROM requests
"""

SORTED_LATENCIES = f"""
WITH {LOOKUPS}
SELECT host, make_timestamp(epoch_us(ts))::DATE AS request_day, list(ms ORDER BY ms) AS latencies
FROM lookups WHERE host IS NOT NULL AND ms IS NOT NULL GROUP BY ALL
"""
