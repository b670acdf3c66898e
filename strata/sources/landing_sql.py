"""Reference SQL (DuckDB dialect) for the landing folder: candidate files,
line parsing, per-file counts, rejected lines and the typed bronze rows.

Fields are split with a regular expression for comma-separated values with
double-quote quoting, independently of Spark's CSV parser, so the two can be
checked against each other.
"""

from __future__ import annotations

from strata.sources.feeds import FEEDS, MAX_STRING_LENGTH, Feed

RUN_TIME = "TIMESTAMP '2027-01-01 00:00:00'"

FEED_CONFIG_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.source_system}' AS feed_system, '{f.prefix}' AS feed_prefix, '{f.bronze_table_name}' AS table_name"
    for f in FEEDS)

NEW_FILES_SQL = f"""
SELECT l.file_path, l.source_system, l.file_name, c.table_name
FROM landed_files l
JOIN ({FEED_CONFIG_SQL}) c
  ON l.source_system = c.feed_system AND starts_with(l.file_name, c.feed_prefix) AND ends_with(l.file_name, '.csv')
WHERE NOT EXISTS (
    SELECT 1 FROM file_processing_log g
    WHERE g.status = 'SUCCESS' AND g.source_system = l.source_system AND g.table_name = c.table_name
      AND g.file_name = l.file_name)
"""

FIELD_PATTERN = r'(?:^|,)("(?:[^"]|"")*"|[^,]*)'


def _typed(raw: str, spark_type: str) -> str:
    if spark_type == "string":
        return raw
    if spark_type in ("date", "timestamp"):
        parsed = (f"CASE WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                  f"THEN TRY_CAST({raw} AS DATE) END")
        if spark_type == "timestamp":
            return f"timezone('UTC', CAST({parsed} AS TIMESTAMP))"
        return parsed
    sql_type = {"bigint": "BIGINT", "int": "INTEGER"}[spark_type]
    return f"TRY_CAST({raw} AS {sql_type})"


def parsed_lines_sql(feed: Feed) -> str:
    """Every data line of the feed's candidate files with its first failing
    rule (NULL when good) and its typed columns."""
    fields = [f"f{i}" for i in range(feed.width)]
    raw_cols = ",\n       ".join(
        f"CASE WHEN len(parts) > {i} THEN nullif("
        f"CASE WHEN starts_with(parts[{i + 1}], '\"') "
        f"THEN replace(parts[{i + 1}][2:-2], '\"\"', '\"') ELSE parts[{i + 1}] END, '') END AS {fields[i]}"
        for i in range(feed.width))
    typed = {name: _typed(fields[i], t) for i, (name, t) in enumerate(feed.columns)}
    type_bad = " OR ".join(f"({fields[i]} IS NOT NULL AND {typed[name]} IS NULL)"
                           for i, (name, t) in enumerate(feed.columns) if t != "string") or "false"
    length_bad = " OR ".join(f"length({fields[i]}) > {MAX_STRING_LENGTH}"
                             for i, (name, t) in enumerate(feed.columns) if t == "string") or "false"
    typed_cols = ", ".join(f"{typed[name]} AS {name}" for name in feed.column_names)
    return f"""
SELECT file_name, line_number, line,
       CASE WHEN len(parts) <> {feed.width} THEN 'field_count'
            WHEN {type_bad} THEN 'type'
            WHEN {length_bad} THEN 'length' END AS reason,
       {typed_cols}
FROM (
    SELECT file_name, line_number, line, parts,
       {raw_cols}
    FROM (
        SELECT file_name, line_number, line,
               regexp_extract_all(text, '{FIELD_PATTERN}', 1) AS parts
        FROM (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM feed_lines) fl
        WHERE line_number > 1 AND text <> ''
          AND file_name IN (SELECT file_name FROM ({NEW_FILES_SQL}) WHERE table_name = '{feed.bronze_table_name}')
    )
)
"""


def file_stats_sql(feed: Feed) -> str:
    return f"""
SELECT n.table_name, n.file_name, coalesce(p.data_lines, 0) AS data_lines, coalesce(p.bad_lines, 0) AS bad_lines,
       CASE WHEN coalesce(p.bad_lines, 0) = 0 THEN coalesce(p.data_lines, 0) ELSE 0 END AS rows_loaded
FROM ({NEW_FILES_SQL}) n
LEFT JOIN (SELECT file_name, count(*) AS data_lines, count(reason) AS bad_lines
           FROM ({parsed_lines_sql(feed)}) GROUP BY file_name) p ON n.file_name = p.file_name
WHERE n.table_name = '{feed.bronze_table_name}'
"""


def ingest_sql(feed: Feed) -> str:
    """Typed bronze rows of the feed's accepted files."""
    return f"""
SELECT {', '.join(feed.column_names)}, {RUN_TIME} AS ingestion_timestamp, file_name AS file_source
FROM ({parsed_lines_sql(feed)}) p
WHERE file_name IN (SELECT file_name FROM ({file_stats_sql(feed)}) WHERE bad_lines = 0)
"""


FILE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(file_stats_sql(f) for f in FEEDS)

REJECTED_FEED_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT file_name, line_number, '{f.bronze_table_name}' AS table_name, reason, line "
    f"FROM ({parsed_lines_sql(f)}) WHERE reason IS NOT NULL" for f in FEEDS)

LOAD_BRONZE_ALL_SQL = f"""
SELECT (SELECT max(log_id) FROM file_processing_log)
         + row_number() OVER (ORDER BY feed_order, file_name) AS log_id,
       source_system, table_name, file_name, 'SUCCESS' AS status, rows_loaded
FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT {i} AS feed_order, '{f.source_system}' AS source_system, table_name, file_name, rows_loaded "
    f"FROM ({file_stats_sql(f)}) WHERE bad_lines = 0" for i, f in enumerate(FEEDS)) + "\n)"

INGEST_SQL = {f.table: ingest_sql(f) for f in FEEDS}
INGEST_CUST_INFO_SQL = INGEST_SQL["crm_cust_info"]
INGEST_PRD_INFO_SQL = INGEST_SQL["crm_prd_info"]
INGEST_SALES_DETAILS_SQL = INGEST_SQL["crm_sales_details"]
INGEST_CUST_AZ12_SQL = INGEST_SQL["erp_cust_az12"]
INGEST_LOC_A101_SQL = INGEST_SQL["erp_loc_a101"]
INGEST_PX_CAT_G1V2_SQL = INGEST_SQL["erp_px_cat_g1v2"]

RERUN_BRONZE_NOOP_SQL = """
SELECT CAST(NULL AS BIGINT) AS log_id, CAST(NULL AS VARCHAR) AS source_system, CAST(NULL AS VARCHAR) AS table_name,
       CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS VARCHAR) AS status, CAST(NULL AS BIGINT) AS rows_loaded
WHERE false
"""

BRONZE_BATCH_COUNTS_SQL = """
WITH per_file AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{f.bronze_table_name}' AS table_name, file_source AS file_name, "
    f"max(ingestion_timestamp) AS ingestion_timestamp, count(*) AS bronze_rows FROM {f.table} GROUP BY file_source"
    for f in FEEDS) + """
), ledger AS (
    SELECT table_name, file_name, max(rows_loaded) AS ledger_rows FROM file_processing_log
    WHERE status = 'SUCCESS' GROUP BY table_name, file_name
)
SELECT coalesce(p.table_name, l.table_name) AS table_name, coalesce(p.file_name, l.file_name) AS file_name,
       p.ingestion_timestamp, coalesce(p.bronze_rows, 0) AS bronze_rows, l.ledger_rows,
       l.table_name IS NOT NULL AS in_ledger, coalesce(p.bronze_rows, 0) = l.ledger_rows AS matches
FROM per_file p FULL JOIN ledger l ON p.table_name = l.table_name AND p.file_name = l.file_name
"""

LOAD_HISTORY_SQL = """
SELECT *, epoch(completed_at) - epoch(started_at) AS duration_seconds
FROM file_processing_log ORDER BY started_at DESC, log_id DESC
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT table_name, reason, count(DISTINCT file_name) AS rejected_files, count(*) AS bad_lines
FROM ({REJECTED_FEED_ROWS_SQL})
GROUP BY table_name, reason
"""
