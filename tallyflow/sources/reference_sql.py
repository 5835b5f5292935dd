"""Reference SQL of the member-line parsers, for cross-checking them with DuckDB.

Each constant is one DuckDB statement over ``csv_lines`` registered as a view
and states what the parser of the same name returns.
"""


def _members(suffix: str, prefix: str = "") -> str:
    return f"""
{prefix}chosen AS (
    SELECT line_id, archive, member, line_no, line, regexp_replace(line, '\\r$', '') AS text
    FROM csv_lines WHERE suffix(member, '{suffix}.csv')
),
{prefix}headers AS (SELECT archive, member, text AS header_text FROM {prefix}chosen WHERE line_no = 1),
{prefix}data AS (
    SELECT c.line_id, c.archive, c.member, c.line_no, c.line,
           string_split(c.text, ';') AS fields, string_split(h.header_text, ';') AS header
    FROM {prefix}chosen c LEFT JOIN {prefix}headers h ON c.archive = h.archive AND c.member = h.member
    WHERE c.text <> '' AND (h.header_text IS NULL OR c.text <> h.header_text)
)"""


def _named(name: str) -> str:
    pos = f"list_position(header, '{name}')"
    return f"CASE WHEN {pos} > 0 AND {pos} <= len(fields) THEN fields[{pos}] END"


SPLIT_MEMBER_LINES = r"""
SELECT line_id, archive, member, line_no, string_split(regexp_replace(line, '\r$', ''), ';') AS fields
FROM csv_lines WHERE suffix(member, '_T.csv')
"""

DROP_HEADER_LINES = f"""
WITH {_members('_T')}
SELECT line_id, archive, member, line_no, fields, header FROM data
"""

_PARSED_COUNTS = f"""
{_members('_T')},
bound AS (
    SELECT *, {_named('UniekeMeetpuntRichtingCode')} AS channel_id, {_named('Categorie')} AS category,
           {_named('Datum')} AS d_txt, {_named('Tijd')} AS t_txt,
           CASE WHEN len(fields) >= 5 THEN fields[5] END AS n_txt
    FROM data
),
parts AS (
    SELECT *,
           TRY_CAST(regexp_extract(d_txt, '^([0-9]{{1,2}})-([0-9]{{1,2}})-([0-9]{{2}})$', 1) AS INTEGER) AS dd,
           TRY_CAST(regexp_extract(d_txt, '^([0-9]{{1,2}})-([0-9]{{1,2}})-([0-9]{{2}})$', 2) AS INTEGER) AS mm,
           TRY_CAST(regexp_extract(d_txt, '^([0-9]{{1,2}})-([0-9]{{1,2}})-([0-9]{{2}})$', 3) AS INTEGER) AS yy,
           TRY_CAST(regexp_extract(t_txt, '^([0-9]{{1,2}}):([0-9]{{2}})$', 1) AS INTEGER) AS hh,
           TRY_CAST(regexp_extract(t_txt, '^([0-9]{{1,2}}):([0-9]{{2}})$', 2) AS INTEGER) AS mi,
           regexp_full_match(coalesce(d_txt, ''), '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{2}}') AS d_ok,
           regexp_full_match(coalesce(t_txt, ''), '[0-9]{{1,2}}:[0-9]{{2}}') AS t_ok
    FROM bound
),
dated AS (
    SELECT *,
           CASE WHEN d_ok THEN TRY_CAST(
               lpad(CAST(CASE WHEN yy <= 68 THEN 2000 + yy ELSE 1900 + yy END AS VARCHAR), 4, '0') || '-' ||
               lpad(CAST(mm AS VARCHAR), 2, '0') || '-' || lpad(CAST(dd AS VARCHAR), 2, '0') AS DATE) END AS d
    FROM parts
),
parsed AS (
    SELECT *,
           CASE WHEN len(fields) < 5 THEN 'short_row'
                WHEN NOT regexp_full_match(n_txt, '-?[0-9]+') OR TRY_CAST(n_txt AS BIGINT) IS NULL THEN 'bad_count'
                WHEN d IS NULL THEN 'bad_date'
                WHEN NOT t_ok OR hh > 23 OR mi > 59 THEN 'bad_time'
           END AS reason
    FROM dated
)"""

LOAD_COUNTS = f"""
WITH {_PARSED_COUNTS}
SELECT channel_id,
       lpad(CAST(dd AS VARCHAR), 2, '0') || '-' || lpad(CAST(mm AS VARCHAR), 2, '0') || '-' ||
       lpad(CAST(yy AS VARCHAR), 2, '0') AS date_text,
       lpad(CAST(hh AS VARCHAR), 2, '0') || ':' || lpad(CAST(mi AS VARCHAR), 2, '0') AS slot,
       category, CAST(n_txt AS BIGINT) AS intensity,
       CAST(date_diff('day', DATE '1970-01-01', d) AS BIGINT) * 86400 + hh * 3600 + mi * 60 AS epoch_s
FROM parsed WHERE reason IS NULL
"""

QUARANTINE_BAD_COUNT_LINES = f"""
WITH {_PARSED_COUNTS}
SELECT line_id, archive, member, line_no, line, reason FROM parsed WHERE reason IS NOT NULL
"""

LOAD_RAW_SITES = f"""
WITH {_members('_Locatie')}
SELECT {_named('MeetpuntRichtingCode')} AS channel_id, {_named('StraatNaamWegVak')} AS street,
       {_named('MeetpuntCode')} AS site_id, {_named('RichtingCode')} AS direction,
       fields[12] AS x_rd, fields[13] AS y_rd
FROM data WHERE len(fields) >= 13
"""


def _int_field(i: int) -> str:
    return f"CASE WHEN regexp_full_match(fields[{i}], '-?[0-9]+') THEN TRY_CAST(fields[{i}] AS INTEGER) END"


LOAD_SITE_ATTRIBUTES = f"""
WITH {_members('_Locatie')}
SELECT fields[1] AS record_code, {_named('MeetpuntRichtingCode')} AS channel_id,
       {_named('RichtingCode')} AS direction, fields[12] AS x_rd, fields[13] AS y_rd,
       {_int_field(17)} AS installed_year, {_int_field(18)} AS lanes,
       fields[19] AS district, fields[20] AS road_class, fields[21] AS counter_kind,
       fields[22] AS owner, fields[29] AS remark
FROM data WHERE len(fields) >= 29
"""

INGEST_ARCHIVES = f"""
WITH {_PARSED_COUNTS},
{_members('_Locatie', 'site_')},
uris AS (
    SELECT DISTINCT regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS archive FROM source_list
),
listed AS (SELECT archive FROM uris WHERE archive <> ''),
present AS (SELECT DISTINCT archive FROM csv_lines),
count_lines AS (
    SELECT archive, count(*) FILTER (WHERE reason IS NULL) AS ok, count(*) FILTER (WHERE reason IS NOT NULL) AS bad
    FROM parsed GROUP BY archive
),
site_lines AS (
    SELECT archive, count(*) FILTER (WHERE len(fields) >= 13) AS ok, count(*) FILTER (WHERE len(fields) < 13) AS bad
    FROM site_data GROUP BY archive
)
SELECT l.archive, CASE WHEN p.archive IS NULL THEN 'missing' ELSE 'loaded' END AS status,
       coalesce(c.ok, 0) AS count_rows, coalesce(s.ok, 0) AS site_records,
       coalesce(c.bad, 0) + coalesce(s.bad, 0) AS rejected_rows
FROM listed l LEFT JOIN present p ON l.archive = p.archive
LEFT JOIN count_lines c ON l.archive = c.archive
LEFT JOIN site_lines s ON l.archive = s.archive
"""
