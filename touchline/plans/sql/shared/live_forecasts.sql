-- The live formula over `inputs`.
WITH gaps AS (
    SELECT *, (hw * 0.55 + hg / 4 * 0.35 + 0.1) - (aw * 0.55 + ag / 4 * 0.35) AS gap,
           -0.08 AS low, 0.12 AS high, 0.5 AS base, 0.65 AS slope
    FROM inputs
)
FROM {{forecasts}}
