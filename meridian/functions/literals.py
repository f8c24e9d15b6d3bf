"""Reading dict-literal response text (Python or JSON notation) as typed Spark values.

Lookup services answered with Python ``repr`` text such as
``{'category': {'categories': [3, 7]}, 'success': True}``. The text is rewritten to
JSON inside the JVM (quoted strings are kept intact, bare ``True``/``False``/``None``
become JSON literals), then parsed strictly as one whole value. Anything that is
not one complete dict gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A single- or double-quoted string with backslash escapes, a run of unquoted text, or a stray quote.
# Possessive repeats keep the matcher's stack flat on very long strings.
_SEGMENTS = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|[^'"]+|['"]"""
# Whole pairs of backslashes: what follows them is not escaped by them.
_PAIRS = r"(?<!\\)((?:\\\\)*+)"


def _quoted_to_json(seg: Column) -> Column:
    """A quoted string as a JSON string: quotes and two-digit escapes rewritten, other escapes kept."""
    inner = F.substring(seg, F.lit(2), F.length(seg) - F.lit(2))
    inner = F.regexp_replace(inner, _PAIRS + r"\\'", "$1'")
    inner = F.regexp_replace(inner, _PAIRS + '"', r'$1\\"')
    inner = F.regexp_replace(inner, _PAIRS + r"\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    return F.concat(F.lit('"'), inner, F.lit('"'))


def _bare_tokens(seg: Column) -> Column:
    seg = F.regexp_replace(seg, r"\bTrue\b", "true")
    seg = F.regexp_replace(seg, r"\bFalse\b", "false")
    return F.regexp_replace(seg, r"\bNone\b", "null")


def literal_to_json(text: Column) -> Column:
    """JSON text for a dict literal, or null when the text is not a single '{...}' value."""
    segs = F.regexp_extract_all(text, F.lit(_SEGMENTS), 0)

    def convert(seg: Column) -> Column:
        quoted = seg.rlike("^['\"]") & (F.length(seg) >= 2)
        return F.when(quoted, _quoted_to_json(seg)).otherwise(_bare_tokens(seg))

    joined = F.trim(F.array_join(F.transform(segs, convert), ""))
    return F.when(joined.rlike(r"^(?s)\{.*\}$"), joined)


def parse_literal(text: Column):
    """Variant value of a whole dict literal; null when empty, malformed or truncated."""
    return F.try_parse_json(literal_to_json(text))


def literal_get(text: Column, path: str, type_name: str) -> Column:
    """Typed value at a JSON path of a dict literal, null when absent or of another shape."""
    return F.try_variant_get(parse_literal(text), path, type_name)
