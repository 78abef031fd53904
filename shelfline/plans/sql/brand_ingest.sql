WITH {eligible}, {verdicts}, {published}
SELECT brand, resolution, size, selling_price, original_price, os, rating, date, day, file FROM published
