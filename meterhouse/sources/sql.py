"""DuckDB reference SQL for the sources, used by the tests to verify the Spark queries."""

# Common table expressions: ``offered`` has one row per pending monthly file, and ``waiting`` has
# the rows of the files without invalid values.
PENDING_FILES = r"""
editions AS (
    SELECT *, 1 AS edition, false AS is_bad FROM trip_files_old
    UNION ALL BY NAME SELECT *, 2 AS edition, false AS is_bad FROM trip_files_new
    UNION ALL BY NAME
    SELECT * REPLACE (try_cast(passenger_count AS DOUBLE) AS passenger_count,
            try_cast(ratecodeid AS DOUBLE) AS ratecodeid),
        3 AS edition,
        NOT (ifnull(t.passenger_count, '0') SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
            AND ifnull(t.ratecodeid, '0') SIMILAR TO '-?[0-9]+(\.[0-9]+)?') AS is_bad
    FROM trip_files_text t),
offered AS (
    SELECT file_name, edition, bool_or(is_bad) AS has_bad_value FROM editions
    WHERE file_name SIMILAR TO 'yellow_tripdata_[0-9]{4}-[0-9]{2}\.parquet'
    GROUP BY file_name, edition QUALIFY edition = max(edition) OVER (PARTITION BY file_name)),
waiting AS (
    SELECT * EXCLUDE (_loaded_at) FROM raw_trips WHERE false
    UNION ALL BY NAME
    SELECT editions.* EXCLUDE (file_name, dispatch_note, edition, is_bad),
        'yellow/' || file_name AS _source_file
    FROM editions JOIN offered USING (file_name, edition) WHERE NOT has_bad_value)"""

INIT_LANDING = """
SELECT column_name, position::INT AS position,
    MAP {'BIGINT': 'bigint', 'DOUBLE': 'double', 'VARCHAR': 'string', 'TIMESTAMP': 'timestamp_ntz',
        'TIMESTAMP WITH TIME ZONE': 'timestamp'}[column_type] AS data_type,
    0::BIGINT AS rows_when_new, filled_rows
FROM (SELECT *, row_number() OVER () AS position FROM (DESCRIBE raw_trips))
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM raw_trips) ON COLUMNS(*)
    INTO NAME column_name VALUE filled_rows) USING (column_name)"""
