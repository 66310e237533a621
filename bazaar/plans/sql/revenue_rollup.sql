WITH l AS (
  SELECT strftime(sale_date, '%Y') AS year, COALESCE(profession, '(unknown)') AS profession,
         COALESCE(category, '(uncategorized)') AS category, amount
  FROM shop_sales)
SELECT CASE GROUPING(year, profession, category) WHEN 0 THEN 'category' WHEN 1 THEN 'profession'
            WHEN 3 THEN 'year' ELSE 'total' END AS level,
       year, profession, category, COUNT(*) AS sales, CAST(SUM(amount) AS BIGINT) AS credits
FROM l GROUP BY ROLLUP (year, profession, category)
