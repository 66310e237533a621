WITH g AS (
  SELECT COALESCE(category, '(uncategorized)') AS category, strftime(sale_date, '%Y-%m') AS month,
         COUNT(*) AS sales, CAST(SUM(amount) AS BIGINT) AS credits
  FROM shop_sales GROUP BY 1, 2),
t AS (SELECT month, SUM(credits) AS total FROM g GROUP BY month)
SELECT g.category, g.month, g.sales, g.credits,
       COALESCE(p.sales, 0) AS prev_sales, COALESCE(p.credits, 0) AS prev_credits,
       g.sales - COALESCE(p.sales, 0) AS sales_delta, g.credits - COALESCE(p.credits, 0) AS credits_delta,
       CAST(g.credits AS DOUBLE) / NULLIF(t.total, 0) AS share
FROM g
LEFT JOIN g p ON p.category = g.category
  AND p.month = strftime(CAST(g.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
JOIN t ON t.month = g.month
