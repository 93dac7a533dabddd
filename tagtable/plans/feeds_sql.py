"""Reference SQL for the feed queries."""

from tagtable.plans.common_sql import (
    TAG_MEMBERSHIPS,
    OS_IN_RANGE,
    PARSED_LINES,
    RECORDS,
    REQUESTS,
    as_set,
    normalize_feed_key,
)

SCAN_PARQUET_FEED = "SELECT did, tags, os FROM tag_feed"

SCAN_JSON_FEED = f"WITH {PARSED_LINES} SELECT did, tags, os::BIGINT AS os FROM parsed_lines WHERE reason IS NULL"

NORMALIZED_RECORDS = f"""
SELECT {normalize_feed_key("did")} AS did, string_split(tags, ',') AS tag, os, seq,
       CASE WHEN coalesce(did, '') = '' THEN 'no_did' WHEN NOT {OS_IN_RANGE} THEN 'os_range' END AS reject_reason
FROM tag_feed
"""

FEED_KEYS = (
    f"SELECT DISTINCT did AS raw_did, {normalize_feed_key('did')} AS did FROM tag_feed"
)

FEED_TAG_LISTS = "SELECT seq, string_split(tags, ',') AS tag FROM tag_feed"

FEED_TAG_SETS = f"SELECT seq, {as_set('tag')} AS tag FROM ({FEED_TAG_LISTS})"

FEED_OS_CODES = f"""
SELECT os AS raw_os, count(*) AS n_records, TRY_CAST(os AS INT) AS os, NOT coalesce({OS_IN_RANGE}, true) AS overflows
FROM tag_feed GROUP BY tag_feed.os
"""

LATEST_RECORDS = f"WITH {RECORDS} SELECT DISTINCT ON (did) did, seq, tags, os FROM records ORDER BY seq DESC"

MENTIONED_TAG_SETS = f"WITH {RECORDS} SELECT did, {as_set('flatten(list(tag))')} AS tag FROM records GROUP BY did"

RECORD_COUNT = f"""
WITH {REQUESTS}
SELECT 'tag_feed' AS source, count(*) AS n_records FROM tag_feed UNION ALL SELECT 'id_lines', count(*) FROM requests
"""

_RUNS = """runs AS (
    SELECT run_id, is_json, lower(operation) AS asked, CASE
        WHEN lower(coalesce(api_type, 'dataframe')) = 'dataframe' THEN 'upsert'
        WHEN asked IN ('append', 'add') THEN 'append'
        WHEN asked IN ('remove', 'overwrite') THEN asked ELSE 'invalid' END AS load_mode
    FROM load_runs)"""

LOAD_RUN_REPORT = f"""
WITH {_RUNS},
counted AS (
    SELECT run_id, load_mode,
           load_mode = 'upsert' AND coalesce(asked IN ('append', 'add', 'remove'), false) AS operation_ignored,
           count(seq) AS n_records,
           count(seq) FILTER (coalesce(did, '') = '') AS n_bad_did,
           count(seq) FILTER (NOT coalesce({OS_IN_RANGE}, load_mode = 'upsert')) AS n_bad_os,
           count(DISTINCT nullif({normalize_feed_key("did")}, '')) AS n_keys
    FROM runs LEFT JOIN tag_feed USING (run_id) WHERE NOT is_json GROUP BY ALL)
SELECT *, load_mode <> 'invalid' AND n_bad_did + n_bad_os = 0 AS loadable FROM counted
"""

JSON_RUN_REPORT = f"""
WITH {_RUNS}, {PARSED_LINES}
SELECT run_id, load_mode, count(seq) AS n_records,
       count(seq) FILTER (reason IS NOT NULL OR (os IS NULL AND load_mode <> 'upsert')) AS n_bad_records,
       load_mode <> 'invalid' AND n_bad_records = 0 AS loadable
FROM runs LEFT JOIN parsed_lines USING (run_id) WHERE is_json GROUP BY run_id, load_mode
"""

QUARANTINE_JSON_LINES = f"""
WITH {PARSED_LINES} SELECT seq, run_id, line, reason FROM parsed_lines WHERE reason IS NOT NULL
"""

FEED_KEY_CONFLICTS = f"""
WITH {RECORDS}
SELECT run_id, did, count(*) AS n_records, count(DISTINCT [{as_set("tag")}]) AS n_tag_sets, count(DISTINCT [os]) AS n_os
FROM records GROUP BY ALL HAVING n_tag_sets > 1 OR n_os > 1
"""

PROVIDER_CONTRIBUTION = f"""
WITH {RECORDS}, {TAG_MEMBERSHIPS},
given AS (SELECT provider, did, tag FROM records JOIN load_runs USING (run_id) WHERE op IN ('append', 'overwrite')),
pairs AS (
    SELECT provider, holdings.did IS NULL AS is_new, count(*) OVER (PARTITION BY did, tag) = 1 AS is_exclusive
    FROM (SELECT DISTINCT provider, did, unnest(tag) AS tag FROM given) LEFT JOIN holdings USING (did, tag))
SELECT provider, n_devices, count(is_new) AS n_pairs, count(*) FILTER (is_new) AS n_new,
       count(*) FILTER (is_exclusive) AS n_exclusive
FROM (SELECT provider, count(DISTINCT did) AS n_devices FROM given GROUP BY provider) LEFT JOIN pairs USING (provider)
GROUP BY ALL
"""
