"""Column expressions for XML strings."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, xpath_string

# Matches any character outside the Char production of XML 1.0.
_INVALID_CHAR_PATTERN = r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"

# The XML parser used by XPath fails the whole query if an element exceeds this attribute limit.
_MAX_ATTRIBUTES = 10_000
_ATTRIBUTE_PATTERN = r"""(?:\s++[^\s<>=]++\s*+=\s*+(?:"[^"<]*+"|'[^'<]*+'))"""


def xml_safe(text: Column) -> Column:
    """Remove characters that are invalid in XML, returning null if the result is empty."""
    return nullif(regexp_replace(text, _INVALID_CHAR_PATTERN, ""), lit(""))


def xml_value(document: Column, xpath: str) -> Column:
    """Extract the text at an XPath in a well-formed document; null if it is missing or empty.

    Each call reparses the document, so use this for single values rather than whole records. Only
    the first 10,000 attributes of an element are accessible.
    """
    without_bom = regexp_replace(document, r"\A\x{FEFF}", "")
    oversized_tag = (
        rf"(<[^\s<>]++{_ATTRIBUTE_PATTERN}{{{_MAX_ATTRIBUTES}}}+){_ATTRIBUTE_PATTERN}++"
    )
    sanitized_xml = regexp_replace(without_bom, oversized_tag, "$1")
    return nullif(xpath_string(sanitized_xml, lit(xpath)), lit(""))
