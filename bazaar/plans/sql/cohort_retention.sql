WITH a AS (SELECT DISTINCT customer_id, year(sale_date) * 12 + month(sale_date) - 1 AS m FROM shop_sales),
f AS (SELECT customer_id, MIN(m) AS c FROM a GROUP BY customer_id),
s AS (SELECT c, COUNT(*) AS cohort_size FROM f GROUP BY c),
g AS (SELECT f.c, CAST(a.m - f.c AS INTEGER) AS months_after, COUNT(*) AS active
      FROM a JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT printf('%04d-%02d', g.c // 12, g.c % 12 + 1) AS cohort, months_after, cohort_size, active,
       CAST(active AS DOUBLE) / cohort_size AS retention
FROM g JOIN s USING (c)
