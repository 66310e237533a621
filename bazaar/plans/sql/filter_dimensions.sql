SELECT * FROM shop_sales
WHERE profession IN ('Weaponsmith', 'Chef') AND category IN ('Rifle', 'Pistol', 'Chef')
