"""Reference SQL for the lookup queries."""

from tagtable.plans.common_sql import (
    TAG_MEMBERSHIPS,
    OS_IN_RANGE,
    RECORDS,
    REQUESTS,
    STORED,
    as_set,
    normalize_feed_key,
    normalize_line_key,
)

_LOOKUP_RESULTS = """
SELECT list_name, did, stored.did IS NOT NULL AS found, tag, coalesce(len(tag), 0)::INT AS n_tags
FROM requests LEFT JOIN stored USING (did)
"""

DEVICE_TAG_LOOKUP = f"""
WITH {RECORDS}, {REQUESTS},
stored AS (SELECT did, {as_set("flatten(list(tag))")} AS tag FROM records WHERE {OS_IN_RANGE} GROUP BY did)
{_LOOKUP_RESULTS}
"""

BULK_LOOKUP = f"WITH {STORED}, {REQUESTS} {_LOOKUP_RESULTS}"

LOOKUP_ID_LISTS = BULK_LOOKUP

POINT_LOOKUP = f"""
WITH {STORED}
SELECT did, tag, coalesce(len(tag), 0)::INT AS n_tags FROM stored WHERE did = '00000000-0000-0000-0000-000000000000'
"""

SCAN_TABLE = f"WITH {STORED} FROM stored"

PREVIEW_TABLE = f"{SCAN_TABLE} ORDER BY did LIMIT 20"

TAG_COUNTS = (
    f"WITH {STORED} SELECT did, coalesce(len(tag), 0)::INT AS n_tags FROM stored"
)

BUILD_TAG_INDEX = f"WITH {TAG_MEMBERSHIPS} SELECT tag, did FROM holdings"

LOOKUP_BY_TAG = "SELECT did FROM device_tags WHERE list_contains(tag, 'spend:high')"

SCAN_ID_LISTS = "SELECT list_name, line FROM id_lines"

COUNTED_LINES = f"{SCAN_ID_LISTS} WHERE length(line) > 3"

LINE_KEYS = (
    f"SELECT DISTINCT line, {normalize_line_key('line')} AS did FROM ({COUNTED_LINES})"
)

UNMATCHED_IDS = f"""
WITH {REQUESTS}
SELECT list_name, did, count(*) AS n_lines FROM requests ANTI JOIN device_tags USING (did) GROUP BY ALL
"""

LOOKUP_SUMMARY = f"""
SELECT list_name, count(*) AS n_lines, count(wanted) AS n_requests, count(DISTINCT wanted) AS n_ids,
       count(did) AS n_hits, n_requests - n_hits AS n_misses, n_hits / nullif(n_requests, 0) AS hit_rate
FROM (SELECT list_name, CASE WHEN length(line) > 3 THEN {normalize_line_key("line")} END AS wanted FROM id_lines)
LEFT JOIN device_tags ON wanted = did
GROUP BY list_name
"""

LOOKUP_MISS_REASONS = f"""
WITH {REQUESTS},
misses AS (
    SELECT DISTINCT list_name, did, trim(split_part(did, ',', 1), ' "' || chr(9)) AS cleaned
    FROM requests ANTI JOIN device_tags USING (did))
SELECT list_name, did, CASE
    WHEN did IN (SELECT {normalize_line_key("did")} FROM device_tags) THEN 'stored_case'
    WHEN {normalize_line_key("cleaned")} IN (SELECT did FROM device_tags) THEN 'dirty_line'
    WHEN did IN (SELECT {normalize_feed_key("did")} FROM tag_feed) THEN 'not_loaded'
    ELSE 'unknown' END AS reason
FROM misses
"""

LIST_TAG_PROFILE = f"""
WITH {REQUESTS}, {TAG_MEMBERSHIPS},
members AS (
    SELECT *, count(*) OVER (PARTITION BY list_name) AS list_size
    FROM (SELECT DISTINCT list_name, did FROM requests SEMI JOIN device_tags USING (did))),
counts AS (SELECT list_name, list_size, tag, count(*) AS n_members FROM members JOIN holdings USING (did) GROUP BY ALL),
shares AS (SELECT tag, count(*) / (SELECT count(*) FROM device_tags) AS table_share FROM holdings GROUP BY tag)
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY n_members DESC, tag))::INT AS tag_rank, tag,
       n_members, n_members / list_size AS list_share, list_share / table_share AS lift
FROM counts JOIN shares USING (tag) QUALIFY tag_rank <= 10
"""
