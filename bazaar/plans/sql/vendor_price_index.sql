WITH priced AS (
    SELECT coalesce(category, '(uncategorized)') AS category, strftime(sale_date, '%Y-%m') AS month, item,
           count(*) AS n, list_sort(list(amount))[((count(*) + 1) // 2)::INT] AS price
    FROM shop_sales WHERE item <> '' GROUP BY ALL
), base AS (SELECT * FROM priced WHERE month = '2021-12')
SELECT p.category, p.month, sum(p.n)::BIGINT AS sales, count(b.n) AS matched_items,
       100.0 * sum(p.price * b.n) / nullif(sum(b.price * b.n), 0) AS price_index
FROM priced p LEFT JOIN base b ON b.category = p.category AND b.item = p.item
GROUP BY p.category, p.month
