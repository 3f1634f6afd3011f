-- Each record of `files` with the reason for its rejection, if any.
WITH required(feed, is_key, kind, paths) AS (VALUES
    ('fixtures', true, 'id', ['fixture.id']),
    ('fixtures', false, 'id', ['league.id']),
    ('fixtures', false, 'name', ['teams.home.name', 'teams.away.name']),
    ('fixtures', false, 'number', ['goals.home', 'goals.away']),
    ('fixtures', false, 'date', ['fixture.date']),
    ('standings', true, 'name', ['team.name']),
    ('standings', false, 'number', ['rank', 'all.played', 'all.win', 'all.draw', 'all.lose',
                                    'all.goals.for', 'all.goals.against', 'goalsDiff', 'points']),
    ('topscorers', true, 'id', ['player.id']),
    ('topscorers', false, 'name', ['player.name', 'statistics[0].team.name']),
    ('topscorers', false, 'number', ['statistics[0].goals.total', 'statistics[0].goals.assists',
                                     'statistics[0].games.appearences'])
), placed AS MATERIALIZED (
    SELECT * EXCLUDE (records), unnest(records) AS record,
           (generate_subscripts(records, 1) - 1)::INTEGER AS pos
    FROM {{file_records}}
), leaves AS (
    SELECT file_id, pos, is_key, kind, json_type(record, '$.' || path) AS found,
           json_extract_string(record, '$.' || path) AS text
    FROM placed JOIN (SELECT feed, is_key, kind, unnest(paths) AS path FROM required) USING (feed)
), verdicts AS (
    SELECT file_id, pos, CASE
        WHEN bool_or(found IS NULL) THEN 'missing_path'
        WHEN bool_or(is_key AND found = 'NULL') THEN 'null_key'
        WHEN bool_or(found <> 'NULL' AND NOT CASE kind
            WHEN 'name' THEN found = 'VARCHAR' AND length(text) <= 255
            WHEN 'date' THEN regexp_full_match(text, '[\d-]{10}T[\d:]{8}(Z|[+-]\d\d:\d\d)?')
                             AND TRY_CAST(text[:19] AS TIMESTAMP) IS NOT NULL
            WHEN 'id' THEN regexp_full_match(text, '-?\d+') AND TRY_CAST(text AS BIGINT) IS NOT NULL
            ELSE regexp_full_match(text, '-?\d+') AND TRY_CAST(text AS INTEGER) IS NOT NULL
        END) THEN 'bad_value' END AS reason
    FROM leaves GROUP BY file_id, pos
)
SELECT * FROM placed JOIN verdicts USING (file_id, pos)
