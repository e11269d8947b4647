"""Identity normalisation and HTML escaping as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: Java's Unicode \s plus the
# information separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces included)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def normalize_login(col: Column) -> Column:
    """Canonical username or email: stripped of surrounding white space, then lower-cased."""
    return F.lower(strip_unicode(col))


def html_escape(col: Column) -> Column:
    """Escape &, <, >, double and single quotes, as for HTML text and attribute values."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out
