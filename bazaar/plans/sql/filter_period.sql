SELECT * FROM shop_sales WHERE sale_date >= TIMESTAMP '2023-12-15 00:00:00'
