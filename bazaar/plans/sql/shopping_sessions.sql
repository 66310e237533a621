WITH o AS (
  SELECT customer_id, sale_date, amount, item,
         LAG(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS prev
  FROM shop_sales),
f AS (
  SELECT *, SUM(CASE WHEN prev IS NULL OR sale_date > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY customer_id ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o)
SELECT customer_id, MIN(sale_date) AS session_start, MAX(sale_date) AS session_end, COUNT(*) AS sales,
       CAST(SUM(amount) AS BIGINT) AS credits, COUNT(DISTINCT item) AS items
FROM f GROUP BY customer_id, sid
