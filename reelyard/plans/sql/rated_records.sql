-- The cleaned rows that have an id, with their ratio. Integer arithmetic keeps it exact.
-- uses: staged_records
SELECT * EXCLUDE (top, bottom, units),
    CASE WHEN abs(units) < 1000000000000000000 THEN (units::DECIMAL(30, 0) * 0.0001)::DECIMAL(18, 4) END AS budget_revenue_ratio
FROM (
    SELECT *, (budget * 100)::HUGEINT AS top, nullif((revenue * 100)::HUGEINT, 0) AS bottom,
        sign(top) * sign(bottom) * ((abs(top) * 100000 // abs(bottom) + 5) // 10) AS units
    FROM staged_records
    WHERE id IS NOT NULL AND source <> 'rejoined'
)
