-- The names in `matches` with their keys: 32-bit Murmur3 with seed 42, in which each trailing
-- byte is a sign-extended block of its own. Rotations are written as sums of two shifts.
WITH spelt AS (
    SELECT team_name, strlen(team_name) AS size,
           [('0x' || pair)::INT::HUGEINT FOR pair IN regexp_extract_all(hex(team_name), '..')] AS b
    FROM (SELECT home_team AS team_name FROM matches UNION SELECT away_team FROM matches)
), blocked AS (
    SELECT team_name, size,
           [b[i] + (b[i + 1] << 8) + (b[i + 2] << 16) + (b[i + 3] << 24)
            FOR i IN range(1, size - 2, 4)]
           || [if(x < 128, x, x + 4294967040) FOR x IN b[size // 4 * 4 + 1:]] AS blocks
    FROM spelt
), absorbed AS (
    SELECT team_name, xor(size, list_reduce(
        [42::HUGEINT] || [(((k << 15) + (k >> 17)) * 461845907) & 4294967295
                          FOR k IN [(block * 3432918353) & 4294967295 FOR block IN blocks]],
        lambda h, k: (((xor(h, k) << 13) + (xor(h, k) >> 19)) * 5 + 3864292196) & 4294967295
    )) AS h0
    FROM blocked
), mixed AS (
    SELECT team_name,
           (xor(h0, h0 >> 16) * 2246822507) & 4294967295 AS h1,
           (xor(h1, h1 >> 13) * 3266489909) & 4294967295 AS h2,
           xor(h2, h2 >> 16) AS h3
    FROM absorbed
)
SELECT team_name, least(h3, 4294967296 - h3)::BIGINT AS team_id FROM mixed
