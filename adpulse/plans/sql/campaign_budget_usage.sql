-- Budget consumed by each campaign's own budget columns.
WITH b AS (
  SELECT c.*, CAST((c.budget - c.remaining_budget) * 100 AS HUGEINT) AS d, CAST(c.budget * 100 AS HUGEINT) AS bb
  FROM campaigns c
)
SELECT campaign_id, budget, remaining_budget,
       CAST(ROUND(budget - remaining_budget, 2) AS DECIMAL(15,2)) AS spent_from_budget_column,
       CAST(SIGN(d) * ((2 * 10000 * ABS(d) + NULLIF(bb, 0)) // (2 * NULLIF(bb, 0))) * 0.01 AS DECIMAL(20,2)) AS budget_used_pct
FROM b
