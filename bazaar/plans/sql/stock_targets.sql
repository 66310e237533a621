-- Every counted day of every item, with the sales of the thirty days that end on it.
WITH daily AS (
  SELECT item, CAST(sale_date AS DATE) AS day, count(*) AS n
  FROM shop_sales WHERE item <> '' AND sale_date < TIMESTAMP '2024-12-16' GROUP BY ALL
), counted AS (
  SELECT item, CAST(unnest(generate_series(greatest(min(day), DATE '2023-12-15'), DATE '2024-12-15', INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily GROUP BY item
), demand AS (
  SELECT c.item, c.day, CAST(coalesce(sum(d.n), 0) AS BIGINT) AS demand
  FROM counted c LEFT JOIN daily d ON d.item = c.item AND d.day BETWEEN c.day - 29 AND c.day GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY item ORDER BY demand) AS place, count(*) OVER (PARTITION BY item) AS n FROM demand
)
SELECT item, CAST(any_value(n) AS INTEGER) AS counted_days, max(demand) FILTER (day = DATE '2024-12-15') AS recent,
  max(demand) FILTER (place = (9 * n + 9) // 10) AS target, max(demand) AS peak
FROM placed GROUP BY item
