"""Reference SQL for the student, song and playlist queries."""

from tagtable.plans.common_sql import ENTRIES, VALID_ENTRY, as_set, is_uuid

_CELLS = ["student_name", "student_city", "student_fees", "student_phone"]

_IS_VALID = f"""student_id IS NOT NULL AND kind IN ('insert', 'update', 'delete_cells', 'delete_row')
    AND coalesce(len(list_filter(cols, lambda c: c IS NULL OR NOT list_contains({_CELLS}, c))), 0) = 0"""


def _build_student_replay_sql(condition: str, order_by: str) -> str:
    """Build SQL that replays student changes with last-write-wins per cell. Ties prefer null, then the greatest value."""
    cell_exprs = ", ".join(
        f"""first(CASE WHEN writes THEN {cell} END ORDER BY pos DESC NULLS LAST,
                  CASE WHEN writes THEN {cell} END DESC NULLS FIRST)
            FILTER (kind = 'delete_row' OR list_contains(cols, '{cell}')) AS {cell}"""
        for cell in _CELLS
    )
    return f"""
    WITH log AS (
        SELECT *, 'insert' AS kind, {_CELLS} AS cols FROM students
        UNION ALL BY NAME SELECT *, {order_by} AS pos FROM student_changes WHERE {_IS_VALID} AND {condition}),
    folded AS (
        SELECT student_id, {cell_exprs},
               first(kind ORDER BY pos DESC NULLS LAST, kind) FILTER (kind IN ('insert', 'delete_row')) AS last_word
        FROM (SELECT *, kind IN ('insert', 'update') AS writes FROM log) GROUP BY student_id)
    SELECT * EXCLUDE (last_word) FROM folded
    WHERE last_word = 'insert' OR {" OR ".join(f"{cell} IS NOT NULL" for cell in _CELLS)}
    """


INSERT_COLUMNS = _build_student_replay_sql("kind = 'insert'", "stmt_id")
UPDATE_COLUMNS = _build_student_replay_sql("kind = 'update'", "stmt_id")
DELETE_CELLS = _build_student_replay_sql("kind = 'delete_cells'", "stmt_id")
APPLY_AS_ONE_BATCH = _build_student_replay_sql("true", "0")

REPLAY_STUDENT_BATCHES = _build_student_replay_sql(
    f"batch_id NOT IN (SELECT batch_id FROM student_changes WHERE NOT ({_IS_VALID}))",
    "batch_id",
)

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN s.{cell} IS DISTINCT FROM t.{cell} THEN '{cell}' END" for cell in _CELLS
)

DIFF_TABLE_VERSIONS = f"""
SELECT student_id,
       CASE WHEN s.student_id IS NULL THEN 'insert' WHEN t.student_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       list_filter([{_CHANGED_COLUMNS}], lambda name: name IS NOT NULL) AS changed_columns
FROM students s FULL JOIN ({REPLAY_STUDENT_BATCHES}) t USING (student_id)
WHERE change_kind <> 'update' OR len(changed_columns) > 0
"""

DELETE_ROWS = "FROM students ANTI JOIN (FROM student_changes WHERE kind = 'delete_row') USING (student_id)"

COPY_STUDENTS = "FROM students"

COPY_LEGACY_BY_POSITION = "FROM legacy_tags WHERE did <> ''"

ADD_COLUMN = "SELECT *, NULL::VARCHAR AS student_email FROM students"

ADD_COLUMN_BACKFILL = """
WITH emails AS (
    SELECT student_id, arg_max_null(student_email, stmt_id) AS student_email FROM student_changes
    WHERE kind = 'update' AND student_id IS NOT NULL AND cols = ['student_email'] GROUP BY student_id)
FROM students FULL JOIN emails USING (student_id) WHERE students.student_id IS NOT NULL OR student_email IS NOT NULL
"""

DROP_COLUMN = "SELECT * EXCLUDE (student_phone) FROM students"

TRUNCATE_STUDENTS = "SELECT 'before' AS stage, count(*) AS n_rows FROM students UNION ALL SELECT 'truncated', 0"

FILTER_NON_KEY = "FROM students WHERE student_city = 'Velmorra'"

BUILD_CITY_INDEX = (
    "SELECT student_city, student_id FROM students WHERE student_city IS NOT NULL"
)

LOOKUP_BY_VALUE = "FROM students SEMI JOIN student_changes USING (student_name)"

_VALIDATED_SONGS = f"""checked AS (
    SELECT *, {is_uuid("id")} AS id_fits, regexp_full_match(blob_hex, '0x([0-9a-fA-F]{{2}})*') AS blob_fits,
           CASE WHEN id IS NULL THEN 'no_id' WHEN NOT id_fits THEN 'bad_id'
                WHEN list_count(tags) < len(tags) THEN 'bad_tags'
                WHEN NOT blob_fits THEN 'bad_data' END AS reject_reason
    FROM song_inserts)"""

TYPED_SONGS = f"""
WITH {_VALIDATED_SONGS}
SELECT seq, CASE WHEN id_fits THEN lower(id) END AS id, {as_set("tags")} AS tags,
       CASE WHEN blob_fits THEN upper(blob_hex[3:]) END AS data_hex, reject_reason
FROM checked
"""

LOAD_SONGS = f"""
WITH {_VALIDATED_SONGS}
SELECT lower(id) AS id, title, album, artist, {as_set("tags")} AS tags, (length(blob_hex) // 2 - 1)::INT AS blob_bytes
FROM checked WHERE reject_reason IS NULL QUALIFY row_number() OVER (PARTITION BY lower(id) ORDER BY seq DESC) = 1
"""

LOAD_PLAYLISTS = f"WITH {ENTRIES} FROM entries"

LOAD_PLAYLISTS_UNORDERED = f"""
SELECT lower(id) AS id, title, album, artist, max(lower(song_id)) AS song_id
FROM playlist_writes WHERE {VALID_ENTRY} GROUP BY ALL
"""

DELETE_PLAYLIST_RANGES = f"""
WITH deletes AS (
    FROM playlist_writes
    WHERE kind = 'delete' AND {is_uuid("id")}
      AND (title IS NOT NULL OR album IS NULL) AND (album IS NOT NULL OR artist IS NULL))
SELECT lower(id) AS id, title, album, artist, arg_max_null(lower(song_id), seq) AS song_id
FROM playlist_writes entry
WHERE {VALID_ENTRY} AND NOT EXISTS (
    FROM deletes d
    WHERE lower(d.id) = lower(entry.id) AND d.seq > entry.seq AND coalesce(d.title, entry.title) = entry.title
      AND coalesce(d.album, entry.album) = entry.album AND coalesce(d.artist, entry.artist) = entry.artist)
GROUP BY ALL
"""

PARTITION_SLICE = f"""
WITH {ENTRIES}, playlist AS (FROM entries WHERE id = '00000000-0000-4000-8000-000000000001')
SELECT 'partition' AS read_name, * FROM playlist UNION ALL SELECT 'prefix', * FROM playlist WHERE title = 'Interlude'
"""

CLUSTERING_RANGE_READ = f"""
WITH {ENTRIES}, playlist AS (FROM entries WHERE id = '00000000-0000-4000-8000-000000000001')
SELECT 'titles' AS read_name, * FROM entries WHERE title BETWEEN 'Fen' AND 'Interlude'
UNION ALL SELECT 'before', * FROM playlist WHERE title < 'Interlude'
UNION ALL SELECT 'albums', * FROM playlist WHERE title = 'Interlude' AND album >= 'C' AND album < 'W'
UNION ALL SELECT 'after', * FROM playlist WHERE [title, album] > ['Interlude', 'M']
"""

CLUSTERING_ORDER = f"""
WITH {ENTRIES}
SELECT *, (row_number() OVER (PARTITION BY id ORDER BY title, album, artist))::INT AS entry_no FROM entries
"""

_SONGS = """songs AS (
    SELECT lower(id) AS known_id, title AS song_title, album AS song_album, artist AS song_artist, tags
    FROM song_inserts QUALIFY row_number() OVER (PARTITION BY lower(id) ORDER BY seq DESC) = 1)"""

AUDIT_PLAYLIST_COPIES = f"""
WITH {ENTRIES}, {_SONGS}
SELECT entries.*, CASE
    WHEN song_id IS NULL THEN 'no_song_id' WHEN known_id IS NULL THEN 'unknown_song'
    WHEN title IS DISTINCT FROM song_title OR album IS DISTINCT FROM song_album OR artist IS DISTINCT FROM song_artist
    THEN 'stale' END AS problem, song_title, song_album, song_artist
FROM entries LEFT JOIN songs ON song_id = known_id WHERE problem IS NOT NULL
"""

PLAYLIST_TAG_SETS = f"""
WITH {ENTRIES}, {_SONGS}
SELECT id, count(*) AS n_entries, count(DISTINCT known_id) AS n_songs, {as_set("flatten(list(tags))")} AS tags
FROM entries LEFT JOIN songs ON song_id = known_id GROUP BY id
"""
