WITH g AS (
  SELECT COALESCE(category, '(uncategorized)') AS category,
         COUNT(*) FILTER (WHERE strftime(sale_date, '%Y-%m') = '2024-11') AS last_month,
         COUNT(*) FILTER (WHERE strftime(sale_date, '%Y-%m') = '2024-10') AS prev_month
  FROM shop_sales
  WHERE sale_date >= TIMESTAMP '2024-10-01 00:00:00' AND sale_date < TIMESTAMP '2024-12-01 00:00:00'
  GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY last_month - prev_month DESC, last_month DESC, category) AS INTEGER) AS rank,
       category, last_month, prev_month, last_month - prev_month AS delta
FROM g ORDER BY rank
