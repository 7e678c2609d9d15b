"""Column expressions for strings."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim, upper


def normalize_code(text: Column | str) -> Column:
    """Trim ASCII spaces and uppercase, preserving tabs, non-breaking spaces and accents."""
    return upper(trim(text))


def is_blank(text: Column | str) -> Column:
    """Return whether a string is empty or contains only spaces."""
    return trim(text) == ""


def digit_shape(text: Column | str) -> Column:
    """Replace every ASCII digit with 9, masking the value while preserving its format."""
    return translate(text, "012345678", "999999999")


def strip_byte_order_mark(text: Column | str) -> Column:
    """Remove the leading byte order mark (BOM) that some programs write to UTF-8 files."""
    return regexp_replace(text, r"\A\x{FEFF}", "")
