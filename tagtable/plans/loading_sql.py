"""Reference SQL for the feed loading queries."""

from tagtable.plans.common_sql import (
    MUTATIONS,
    EMPTY_DEVICES,
    OS_IN_RANGE,
    PARSED_LINES,
    STORED,
    normalize_feed_key,
    replay_log,
    set_difference,
)


def _build_feed_log_sql(op: str, condition: str = OS_IN_RANGE) -> str:
    return f"""(
        SELECT did, row_number() OVER (ORDER BY seq) AS pos, '{op}' AS op, tag, os FROM records WHERE {condition})"""


def _build_json_log_sql(op: str, condition: str) -> str:
    return f"""(
        SELECT {normalize_feed_key("did")} AS did, row_number() OVER (ORDER BY tags NULLS FIRST, os NULLS FIRST) AS pos,
               '{op}' AS op, string_split(tags, ',') AS tag, os
        FROM parsed_lines WHERE reason IS NULL AND {condition})"""


def _build_replay_sql(log_sql: str) -> str:
    return f"WITH {STORED}, {MUTATIONS}, {PARSED_LINES} FROM {replay_log('stored', log_sql)}"


_UPSERTS = _build_feed_log_sql("overwrite", f"coalesce({OS_IN_RANGE}, true)")

LOAD_FEED_UPSERT = _build_replay_sql(_UPSERTS)
LOAD_FEED_APPEND = _build_replay_sql(_build_feed_log_sql("append"))
LOAD_FEED_REMOVE = _build_replay_sql(_build_feed_log_sql("remove"))
LOAD_FEED_OVERWRITE = _build_replay_sql(_build_feed_log_sql("overwrite"))

LOAD_JSON_FEED = _build_replay_sql(_build_json_log_sql("overwrite", "true"))
APPEND_JSON_FEED = _build_replay_sql(_build_json_log_sql("append", "os IS NOT NULL"))

REPLAY_TAG_MUTATIONS = _build_replay_sql("mutations")
REQUESTED_APPENDS = _build_replay_sql("(FROM mutations WHERE op = 'append')")
REQUESTED_REMOVALS = _build_replay_sql("(FROM mutations WHERE op = 'remove')")
REQUESTED_OVERWRITES = _build_replay_sql("(FROM mutations WHERE op = 'overwrite')")

_LATEST_RUN = "(SELECT run_id FROM load_runs WHERE NOT is_json ORDER BY started_at DESC, run_id DESC LIMIT 1)"

LOAD_LATEST_RUN = _build_replay_sql(
    _build_feed_log_sql("append", f"{OS_IN_RANGE} AND run_id = {_LATEST_RUN}")
)

UPSERT_TEXT_TAGS = f"""
WITH {MUTATIONS},
winners AS (
    SELECT did, arg_max_null(tags, seq) AS tag, arg_max_null(os, seq)::INT AS os
    FROM records WHERE coalesce({OS_IN_RANGE}, true) GROUP BY did)
FROM winners UNION ALL SELECT did, tag, os FROM legacy_tags ANTI JOIN winners USING (did)
"""

_RECORDED_RUNS = f"""{STORED}, {PARSED_LINES},
runs AS (
    SELECT run_id, row_number() OVER (ORDER BY started_at, run_id) AS turn, is_json,
           lower(coalesce(api_type, 'dataframe')) = 'dataframe' AS upserts,
           CASE WHEN upserts THEN 'overwrite' WHEN lower(operation) = 'add' THEN 'append'
                ELSE lower(operation) END AS op
    FROM load_runs),
delivered AS (
    SELECT run_id, true AS is_json, seq, did, tags, os, reason IS NOT NULL AS is_bad FROM parsed_lines
    UNION ALL
    SELECT run_id, false, seq, did, tags, os, coalesce(did, '') = '' OR NOT coalesce({OS_IN_RANGE}, true) FROM tag_feed),
log AS (
    SELECT {normalize_feed_key("did")} AS did, row_number() OVER (ORDER BY turn, seq) AS pos, turn, op,
           string_split(tags, ',') AS tag, os
    FROM delivered JOIN runs USING (run_id, is_json)
    WHERE op IN ('append', 'remove', 'overwrite')
    QUALIFY NOT bool_or(is_bad OR (os IS NULL AND NOT upserts)) OVER (PARTITION BY run_id))"""

RUN_LOADER_HISTORY = f"WITH {_RECORDED_RUNS} FROM {replay_log('stored', 'log')}"

# Replay the log to get the state immediately before and after each run, for the devices in that run.
AUDIT_LOAD_EFFECTS = f"""
WITH {_RECORDED_RUNS},
moments AS (SELECT DISTINCT did, turn AS audited, unnest([0, 1]) AS done FROM log),
first_rows AS (FROM moments JOIN stored USING (did)),
log_so_far AS (FROM moments JOIN log USING (did) WHERE turn < audited + done),
states AS (FROM {replay_log("first_rows", "log_so_far", "audited, done,")}),
effects AS (
    SELECT audited AS turn, count(*) FILTER (before.did IS NULL) AS n_created,
           sum(len({set_difference("after.tag", "before.tag")})) AS n_gained,
           sum(len({set_difference("before.tag", "after.tag")})) AS n_lost
    FROM (FROM states WHERE done = 1) after LEFT JOIN (FROM states WHERE done = 0) before USING (audited, did)
    GROUP BY audited),
counted AS (SELECT run_id, is_json, count(*) AS n FROM delivered GROUP BY ALL)
SELECT run_id,
       n_created IS NOT NULL OR (n IS NULL AND coalesce(op IN ('append', 'remove', 'overwrite'), false)) AS loaded,
       coalesce(n, 0) AS n_records, coalesce(n_created, 0) AS n_created, coalesce(n_gained, 0)::BIGINT AS n_gained,
       coalesce(n_lost, 0)::BIGINT AS n_lost
FROM runs LEFT JOIN counted USING (run_id, is_json) LEFT JOIN effects USING (turn)
"""

_TOTALS = "count(*) AS n_rows, coalesce(sum(len(tag)), 0)::BIGINT AS n_tags, count(*) - count(os) AS n_without_os"

TRUNCATE_AND_RELOAD = f"""
WITH {STORED}, {MUTATIONS}
SELECT 'before' AS stage, {_TOTALS} FROM stored
UNION ALL SELECT 'truncated', 0, 0, 0
UNION ALL SELECT 'reloaded', {_TOTALS} FROM {replay_log(EMPTY_DEVICES, _UPSERTS)}
"""

RESTORE_TABLE_VERSION = f"""
WITH {STORED}, {MUTATIONS}
SELECT unnest(['before', 'restored']) AS stage, {_TOTALS} FROM stored
UNION ALL SELECT 'upserted', {_TOTALS} FROM {replay_log("stored", _UPSERTS)}
UNION ALL SELECT 'appended', {_TOTALS} FROM {replay_log("stored", _build_feed_log_sql("append"))}
"""

REJECTED_RECORD_REPORT = f"""
WITH judged AS (
    SELECT run_id, seq, CASE
        WHEN coalesce(did, '') = '' THEN 'no_did'
        WHEN os IS NULL THEN 'no_os'
        WHEN NOT {OS_IN_RANGE} THEN 'os_range'
        WHEN coalesce(lower(op), '') NOT IN ('append', 'add', 'remove', 'overwrite') THEN 'unknown_op' END AS reason
    FROM tag_feed)
SELECT provider, reason, count(*) AS n_records, count(DISTINCT run_id) AS n_runs, min(seq) AS first_seq
FROM judged LEFT JOIN load_runs USING (run_id) WHERE reason IS NOT NULL GROUP BY ALL
"""
