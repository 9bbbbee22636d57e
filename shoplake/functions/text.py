"""String, list and JSON column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A product page path: exactly "/products/" then ASCII digits, anything after.
PRODUCT_PATH = r"^/products/([0-9]+)"
# A product id or list element: "prod_" then ASCII digits only.
PRODUCT_ID = r"^prod_([0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits_to_long(digits: Column) -> Column:
    """Digit text as a long; NULL for empty text or a number beyond a long."""
    return F.when(digits != "", digits.try_cast("long"))


def product_number_from_path(details) -> Column:
    """The product number an event path refers to, or NULL.

    ``/products/42?ref=x`` gives 42; case and a leading space matter, so
    ``/PRODUCTS/12`` and `` /products/3`` refer to nothing.
    """
    return _digits_to_long(F.regexp_extract(_col(details), PRODUCT_PATH, 1))


def product_number_from_id(product_id) -> Column:
    """The product number of ``prod_<digits>`` (``prod_0000042`` is 42), or NULL."""
    return _digits_to_long(F.regexp_extract(_col(product_id), PRODUCT_ID, 1))


def presence_map(values: Column) -> Column:
    """Aggregate: a map from each distinct non-NULL value to 1 (empty if none).

    Values are flags of presence, not counts.
    """
    return F.map_from_entries(
        F.transform(F.array_sort(F.collect_set(values)), lambda v: F.struct(v, F.lit(1)))
    )


def compact_json(value: Column) -> Column:
    """Compact JSON text of a struct or array, NULL fields written as ``null``."""
    return F.to_json(value, {"ignoreNullFields": "false"})
