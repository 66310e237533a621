WITH r AS (
  SELECT item, amount, row_number() OVER (PARTITION BY item ORDER BY amount) AS pos,
         COUNT(*) OVER (PARTITION BY item) AS n
  FROM shop_sales)
SELECT item, MAX(n) AS sales, MIN(amount) AS min_amount,
       MIN(amount) FILTER (WHERE pos = GREATEST(CEIL(0.25 * n), 1)) AS p25,
       MIN(amount) FILTER (WHERE pos = GREATEST(CEIL(0.5 * n), 1)) AS median,
       MIN(amount) FILTER (WHERE pos = GREATEST(CEIL(0.75 * n), 1)) AS p75,
       MAX(amount) AS max_amount, AVG(amount) AS mean_amount
FROM r GROUP BY item
