"""Column mapping and type conversion for tables read as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.sales import integer_text


def map_columns(df: DataFrame, mapping: list[tuple[str, str]]) -> DataFrame:
    """Select, rename and order columns by name: ``[(from, to), ...]``.

    A source column missing from ``df`` becomes a NULL string column, as a
    CSV header that lacks a name would give.
    """
    present = set(df.columns)
    return df.select(*[(F.col(f"`{src}`") if src in present else F.lit(None).cast("string")).alias(dst)
                       for src, dst in mapping])


def convert_types(df: DataFrame, types: dict[str, str], lenient: bool = False) -> DataFrame:
    """Convert text columns to integer types.

    Strict (default): a value that is not an optional minus sign and digits
    fitting the type raises an error when the frame is computed. Lenient:
    such a value becomes NULL. Either way ``'12.5'`` or ``'1e3'`` are not
    integers and are never truncated or rounded.
    """
    out = []
    for name in df.columns:
        type_name = types.get(name)
        if type_name is None:
            out.append(F.col(f"`{name}`"))
            continue
        raw = F.col(f"`{name}`")
        parsed = integer_text(raw, type_name)
        if not lenient:
            parsed = F.when(raw.isNull() | parsed.isNotNull(), parsed).otherwise(
                F.raise_error(F.concat(F.lit(f"not an integer in {name}: "), raw)).cast(type_name))
        out.append(parsed.alias(name))
    return df.select(*out)
