WITH x AS (
  SELECT m.file_path, 'sale' AS fact_type, m.sale_id AS fact_id
  FROM mail_ingests m JOIN shop_sales s ON s.id = m.sale_id
  WHERE s.profession IS NULL OR s.category IS NULL
  UNION ALL
  SELECT m.file_path, 'purchase', m.purchase_id
  FROM mail_ingests m JOIN shop_purchases p ON p.id = m.purchase_id
  WHERE p.category IS NULL)
SELECT file_path, MIN(fact_type) AS fact_type, MIN(fact_id) AS fact_id FROM x GROUP BY file_path
