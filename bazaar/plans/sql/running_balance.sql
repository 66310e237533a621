WITH d AS (
  SELECT CAST(sale_date AS DATE) AS day, amount AS income, 0 AS spend FROM shop_sales
  UNION ALL
  SELECT CAST(sale_date AS DATE) AS day, 0 AS income, amount AS spend FROM shop_purchases),
g AS (SELECT day, CAST(SUM(income) AS BIGINT) AS income, CAST(SUM(spend) AS BIGINT) AS spend FROM d GROUP BY day)
SELECT day, income, spend, income - spend AS net,
       CAST(SUM(income - spend) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM g ORDER BY day
