"""DuckDB SQL equivalents of the jobs in :mod:`morrowatt.plans.ingestion`."""

from morrowatt.plans.inputs_sql import CLEANED_INPUTS

_NUMBER_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"
_NUMBER_OR_MISSING_PATTERN = r"'(-?[0-9]+(\.[0-9]+)?|NA|NaN)?'"

_HOURLY_FILES = rf"""
hourly_lines AS (
    SELECT file_id, series_id, unnest(lines) AS line_text, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT DISTINCT file_id, series_id, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM hourly_files)),
hourly_fields AS (
    SELECT *, len(string_split(line_text, ',')) AS n_fields, trim(split_part(line_text, ',', 1), ' ') AS stamp,
           trim(split_part(line_text, ',', 2), ' ') AS amount
    FROM hourly_lines WHERE line_no > 1 AND line_text <> ''),
hourly_judged AS (
    SELECT *,
           CASE WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?') THEN
               try_strptime(stamp[:19], '%Y-%m-%d %H:%M:%S') - to_minutes(coalesce(
                   if(stamp[20] = '-', -1, 1) * (60 * try_cast(stamp[21:22] AS INT) + try_cast(stamp[24:25] AS INT)),
                   0)) END AS ds,
           CASE WHEN n_fields <> 2 THEN 'field_count' WHEN ds IS NULL THEN 'bad_time'
                WHEN NOT regexp_full_match(amount, {_NUMBER_OR_MISSING_PATTERN}) THEN 'bad_number' END AS reason
    FROM hourly_fields),
hourly_file_values AS (
    SELECT series_id, ds, first(try_cast(amount AS DOUBLE) ORDER BY file_id DESC, line_no DESC) AS y,
           max(file_id) AS file_id
    FROM hourly_judged WHERE reason IS NULL AND regexp_full_match(amount, {_NUMBER_PATTERN}) GROUP BY ALL)
"""

REGIONAL_FILES = rf"""
regional_lines AS (
    SELECT file_id, zone_id, [trim(name, ' ') FOR name IN string_split(lines[1], ';')] AS header,
           unnest(lines) AS line_text, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT DISTINCT file_id, zone_id, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM regional_files)),
regional_fields AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(line_text, ';')] AS fields,
           [i FOR i IN range(3, len(header) + 1) IF regexp_full_match(header[i], 'Load\..+\.t0|Load .+ t0')] AS places
    FROM regional_lines WHERE line_no > 1 AND line_text <> ''),
regional_judged AS (
    SELECT *,
           CASE WHEN regexp_full_match(fields[1] || ';' || fields[2], '\d{{4}}-\d\d-\d\d;\d\d:\d\d') THEN
               try_strptime(fields[1] || ' ' || fields[2], '%Y-%m-%d %H:%M') END AS ds,
           CASE WHEN len(fields) <> len(header) THEN 'field_count' WHEN ds IS NULL THEN 'bad_time'
                WHEN len([i FOR i IN places IF NOT regexp_full_match(fields[i], {_NUMBER_OR_MISSING_PATTERN})]) > 0
                THEN 'bad_number' END AS reason
    FROM regional_fields),
regional AS (
    SELECT zone_id, header[place][6:-4] AS region, ds,
           first(try_cast(fields[place] AS DOUBLE) ORDER BY file_id DESC, line_no DESC, place DESC) AS y,
           max(file_id) AS file_id
    FROM (SELECT *, unnest(places) AS place FROM regional_judged WHERE reason IS NULL)
    WHERE regexp_full_match(fields[place], {_NUMBER_PATTERN}) GROUP BY ALL)
"""

TARIFF_FILES = r"""
tariff_texts AS (
    SELECT file_id, regexp_split_to_array(
        array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(payload), '..')], ''), '\r?\n'
    ) AS lines FROM tariff_files),
tariff_lines AS (
    SELECT file_id, line_no, [trim(field, ' ') FOR field IN string_split(line, chr(9))] AS fields
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM tariff_texts)),
tariffs AS (
    SELECT try_cast(fields[1] AS DATE) AS tariff_date,
           first(upper(fields[2]) ORDER BY file_id DESC, line_no DESC) AS colour, max(file_id) AS file_id
    FROM tariff_lines
    WHERE line_no > 1 AND len(fields) = 2 AND fields[2] <> '' AND regexp_full_match(fields[1], '\d{4}-\d\d-\d\d')
          AND tariff_date IS NOT NULL
    GROUP BY ALL)
"""

HOURLY_FILE_VALUES = f"WITH {_HOURLY_FILES} SELECT * FROM hourly_file_values"

REGIONAL_FILE_VALUES = f"WITH {REGIONAL_FILES} SELECT * FROM regional"

TARIFF_CALENDAR = f"WITH {TARIFF_FILES} SELECT * FROM tariffs"

REJECTED_LOAD_LINES = f"""
WITH {_HOURLY_FILES}, {REGIONAL_FILES}
SELECT 'hourly_files' AS source_table, file_id, line_no, reason, line_text FROM hourly_judged WHERE reason IS NOT NULL
UNION ALL
SELECT 'regional_files', file_id, line_no, reason, line_text FROM regional_judged WHERE reason IS NOT NULL
"""

REGIONAL_TOTAL_CHECK = f"""
WITH {REGIONAL_FILES},
sizes AS (SELECT zone_id, count(DISTINCT region) FILTER (region <> 'NAT') AS n_regions FROM regional GROUP BY ALL),
instants AS (
    SELECT zone_id, ds, CASE WHEN count(*) = any_value(n_regions) + 1 THEN
        abs(sum(y) FILTER (region = 'NAT') - coalesce(sum(y) FILTER (region <> 'NAT'), 0)) END AS gap
    FROM regional JOIN sizes USING (zone_id) GROUP BY ALL)
SELECT zone_id, ds::DATE AS load_date, count(*) AS n_instants, count(gap) AS n_complete,
       avg(gap) AS mean_gap, max(gap) AS max_gap
FROM instants GROUP BY ALL
"""

CORRECTED_LOAD_HISTORY = f"""
WITH {CLEANED_INPUTS}, {_HOURLY_FILES}
SELECT series_id, ds, coalesce(c.y, h.y) AS y, h.y AS previous_y,
       CASE WHEN h.y IS NULL THEN 'inserted' WHEN c.y IS NULL THEN 'kept'
            WHEN c.y = h.y THEN 'confirmed' ELSE 'updated' END AS action
FROM hourly h FULL JOIN (FROM hourly_file_values WHERE ds = date_trunc('hour', ds)) c USING (series_id, ds)
"""

REFRESHED_LAG_TABLE = f"""
WITH {CLEANED_INPUTS},
early AS (
    SELECT series_id, ds, first(y ORDER BY received_at DESC, y DESC) AS y
    FROM raw_load WHERE usable AND whole_hour AND received_at < '2017-12-01' GROUP BY ALL)
SELECT d.series_id, d.ds, d.y, y_lag_1d, y_lag_1w,
       CASE WHEN e.y IS NULL THEN 'inserted'
            WHEN e.y <> d.y OR e1.y IS DISTINCT FROM y_lag_1d OR e7.y IS DISTINCT FROM y_lag_1w THEN 'updated'
            ELSE 'unchanged' END AS change
FROM day_ahead d
LEFT JOIN early e ON e.series_id = d.series_id AND e.ds = d.ds
LEFT JOIN early e1 ON e1.series_id = d.series_id AND e1.ds = d.ds - INTERVAL 1 DAY
LEFT JOIN early e7 ON e7.series_id = d.series_id AND e7.ds = d.ds - INTERVAL 7 DAY
"""
