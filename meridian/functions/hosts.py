"""Host and URL column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One label of a host: letters of any script, decimal digits, '_' or '-'.
LABEL_CHARS = r"[\p{L}\p{Nd}_-]"
IPV4_SHAPE = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_host(c: str | Column) -> Column:
    """Trim blanks, lower-case, drop one ':port' suffix, then trailing dots; empty gives null.

    One regex pass does the trimming and both suffix rules (dots before a port go with
    it, as when the port is dropped first). The empty-to-null step wraps the value in a
    one-element array so the regex runs once per row rather than in a test and a branch.
    """
    h = F.lower(F.regexp_replace(_col(c), r"^\s+|\.*(?::[0-9]+)?\s*$", ""))
    return F.get(F.array_remove(F.array(h), F.lit("")), 0)


def host_from_url(c: str | Column) -> Column:
    """Host of a URL: drop an http(s) scheme (any case) and everything from the first '/', '?' or '#'."""
    rest = F.regexp_replace(_col(c), r"^(?i)https?://", "")
    return normalize_host(F.regexp_extract(rest, r"^[^/?#]*", 0))


def with_scheme(host: str | Column) -> Column:
    """Prefix 'https://' unless the text already starts with http:// or https:// in any case."""
    h = _col(host)
    return F.when(h.rlike(r"^(?i)https?://"), h).otherwise(F.concat(F.lit("https://"), h))


def urlsafe_b64(c: str | Column) -> Column:
    """Unpadded URL-safe Base64 of the UTF-8 bytes of a string."""
    b = F.base64(F.encode(_col(c), "UTF-8"))
    b = F.regexp_replace(b, r"[\r\n=]", "")
    return F.translate(b, "+/", "-_")


def last_two_labels(c: str | Column) -> Column:
    """'x.a.co.uk' -> 'co.uk'."""
    return F.substring_index(_col(c), ".", -2)


def is_exact_host(c: str | Column) -> Column:
    """IPv4-shaped or dotless hosts are matched only exactly."""
    h = _col(c)
    return h.rlike(IPV4_SHAPE) | ~h.contains(".")


def subdomain_prefix_ok(host: str | Column, domain: str | Column) -> Column:
    """True when host is the domain itself, or '<labels>.' + domain with well-formed labels."""
    h, d = _col(host), _col(domain)
    plen = F.length(h) - F.length(d) - F.lit(1)
    before = F.substring(h, F.lit(1), plen)
    return (h == d) | (
        h.endswith(F.concat(F.lit("."), d))
        & (plen > 0)
        & before.rlike(rf"^{LABEL_CHARS}+(\.{LABEL_CHARS}+)*$")
    )
