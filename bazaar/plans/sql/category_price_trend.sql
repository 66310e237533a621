WITH g AS (
  SELECT COALESCE(category, '(uncategorized)') AS category, strftime(sale_date, '%Y-%m') AS month,
         COUNT(*) AS sales, ROUND(AVG(amount)) AS avg_price
  FROM shop_sales GROUP BY 1, 2)
SELECT g.category, g.month, g.sales, g.avg_price, p.avg_price AS prev_avg_price,
       g.avg_price - p.avg_price AS price_change,
       CASE WHEN p.avg_price <> 0 THEN 100.0 * (g.avg_price - p.avg_price) / p.avg_price END AS change_pct
FROM g LEFT JOIN g p ON p.category = g.category
  AND p.month = strftime(CAST(g.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
