SELECT source_key, brand, resolution, size, selling_price, original_price, os, rating, date, n_fields
FROM tv_listings WHERE brand = 'Veltrona'
