WITH p AS (
  SELECT customer_id, CAST(DATE '2024-12-15' - CAST(MAX(sale_date) AS DATE) AS INTEGER) AS recency_days,
         COUNT(*) AS frequency, CAST(SUM(amount) AS BIGINT) AS monetary
  FROM shop_sales GROUP BY customer_id),
s AS (
  SELECT *,
    CAST(6 - ntile(5) OVER (ORDER BY recency_days, customer_id) AS INTEGER) AS r_score,
    CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
    CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
  FROM p)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM s
