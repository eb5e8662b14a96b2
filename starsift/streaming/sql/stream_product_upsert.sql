-- The stream must end where the batch merge does.
SELECT url, stored_id, title, brand, sku, specs_json, updated_at FROM merged_products
