SELECT source_key, brand, resolution, size, selling_price, original_price, os, rating, date FROM tv_listings
