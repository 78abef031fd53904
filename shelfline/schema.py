"""Column layout of a TV listing delivery and of the landed-lines table.

A delivery is a headed CSV file.  Every operator in this package works on a
*landed lines* DataFrame: one row per data line of a delivered file, with
the file's key relative to the landing root, the eight cells as text and
the number of fields the line had.  ``sources.read_deliveries`` builds that
shape from CSV files; a table already stored in that shape can be used as is.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Header line of every delivery file, in file order.  Note the trailing space
# after "Size": it is part of the delivered header.
DELIVERY_HEADER = (
    "Brand",
    "Resolution",
    "Size ",
    "Selling Price",
    "Original Price",
    "Operating System",
    "Rating",
    "date",
)

# Our column names for the eight cells, in the same order as DELIVERY_HEADER.
CELL_COLUMNS = (
    "brand",
    "resolution",
    "size",
    "selling_price",
    "original_price",
    "os",
    "rating",
    "date",
)

# Header name (trimmed) -> column name.  Rule fields are resolved through
# this mapping, so "Size" and "Size " name the same column.
HEADER_TO_COLUMN = {h.strip(): c for h, c in zip(DELIVERY_HEADER, CELL_COLUMNS)}

# Numeric cells that the number rules apply to.
NUMBER_COLUMNS = ("size", "selling_price", "original_price", "rating")

WELL_FORMED_FIELDS = 8
# Marks a delivery that couldn't be read; a line always has a field.
UNREADABLE_FIELDS = 0

LINES_SCHEMA = T.StructType(
    [T.StructField("source_key", T.StringType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in CELL_COLUMNS]
    + [T.StructField("n_fields", T.IntegerType(), False)]
)

PUBLISHED_COLUMNS = CELL_COLUMNS + ("day", "file")
