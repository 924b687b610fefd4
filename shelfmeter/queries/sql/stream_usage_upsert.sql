SELECT * FROM usage_by_item_country
