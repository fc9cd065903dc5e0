-- Budget-column spend against all-time event spend per campaign.
WITH e AS (
  SELECT c.campaign_id, c.budget - c.remaining_budget AS budget_spent,
         COALESCE(SUM(i.impression_cost), 0) AS imp
  FROM campaigns c LEFT JOIN impressions i ON i.campaign_id = c.campaign_id
  GROUP BY c.campaign_id, c.budget, c.remaining_budget
), k AS (
  SELECT i.campaign_id, SUM(cl.cpc_amount) AS clk
  FROM impressions i JOIN ad_clicks cl ON cl.impression_id = i.impression_id GROUP BY i.campaign_id
)
SELECT e.campaign_id, CAST(budget_spent AS DECIMAL(15,2)) AS budget_spent, CAST(imp AS DECIMAL(22,4)) AS impression_spend,
       CAST(COALESCE(clk, 0) AS DECIMAL(22,4)) AS click_spend,
       CAST(budget_spent - imp - COALESCE(clk, 0) AS DECIMAL(24,4)) AS gap
FROM e LEFT JOIN k ON k.campaign_id = e.campaign_id
