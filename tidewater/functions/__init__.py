"""Column functions: built-in Spark expressions, no Python UDFs."""

from tidewater.functions.sales import (category_before_hyphen, integer_text, is_bad_integer_text,
                                       ratio_or_null, units_as_text)

__all__ = ["category_before_hyphen", "integer_text", "is_bad_integer_text", "ratio_or_null", "units_as_text"]
