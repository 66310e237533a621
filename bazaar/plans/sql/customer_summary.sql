WITH per AS (
  SELECT customer_id, MIN(sale_date) AS first_sale, COUNT(*) AS n_all,
         COUNT(*) FILTER (WHERE sale_date >= TIMESTAMP '2023-12-15 00:00:00') AS n_period,
         SUM(amount) FILTER (WHERE sale_date >= TIMESTAMP '2023-12-15 00:00:00') AS credits
  FROM shop_sales GROUP BY customer_id),
g AS (
  SELECT COUNT(*) FILTER (WHERE n_period > 0) AS active,
         COUNT(*) FILTER (WHERE n_period > 0 AND first_sale >= TIMESTAMP '2023-12-15 00:00:00') AS new_c,
         COUNT(*) FILTER (WHERE n_period > 0 AND n_all > 1) AS returning_c,
         SUM(credits) AS credits
  FROM per)
SELECT active AS active_customers, new_c AS new_customers, returning_c AS returning_customers_lifetime,
       CASE WHEN active > 0 THEN CAST((200 * credits + active) // (2 * active) AS DOUBLE) / 100 END AS avg_spend_per_customer,
       CASE WHEN active > 0 THEN ROUND_EVEN(100.0 * returning_c / active, 1) ELSE 0.0 END AS repeat_rate
FROM g
