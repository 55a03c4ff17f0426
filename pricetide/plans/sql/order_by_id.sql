SELECT * FROM item_prices ORDER BY id
