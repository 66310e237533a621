WITH u AS (
  SELECT lower(regexp_replace(item, '^\s+|\s+$', '', 'g')) AS item_key, 1 AS s_n, amount AS s_amt, 0 AS p_n, 0 AS p_amt FROM shop_sales
  UNION ALL
  SELECT lower(regexp_replace(item, '^\s+|\s+$', '', 'g')), 0, 0, 1, amount FROM shop_purchases)
SELECT item_key, CAST(SUM(s_n) AS BIGINT) AS sold, CAST(SUM(s_amt) AS BIGINT) AS sales_credits,
       CAST(SUM(p_n) AS BIGINT) AS bought, CAST(SUM(p_amt) AS BIGINT) AS purchase_credits,
       CAST(SUM(s_amt) - SUM(p_amt) AS BIGINT) AS margin
FROM u WHERE item_key <> '' GROUP BY item_key
