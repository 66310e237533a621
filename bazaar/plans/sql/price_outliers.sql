WITH s AS (SELECT id, item, amount FROM shop_sales WHERE item <> ''),
m AS (SELECT item, COUNT(*) AS n, MEDIAN(amount) AS med FROM s GROUP BY item HAVING COUNT(*) >= 5),
d AS (SELECT s.id, s.item, s.amount, m.med, ABS(s.amount - m.med) AS dev FROM s JOIN m USING (item)),
a AS (SELECT item, MEDIAN(dev) AS mad FROM d GROUP BY item HAVING MEDIAN(dev) > 0)
SELECT d.id, d.item, d.amount, CAST(d.med AS DOUBLE) AS median_amount, CAST(a.mad AS DOUBLE) AS mad,
       d.dev / a.mad AS score
FROM d JOIN a USING (item) WHERE d.dev > 5 * a.mad
