"""Text trimming, length and hashing expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode's White_Space characters and the four separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def letter_count(text: Column) -> Column:
    """Count ASCII letters only, excluding digits, spaces and accented letters."""
    return F.length(F.regexp_replace(text, "[^A-Za-z]+", ""))


def char_count(text: Column) -> Column:
    """Count Unicode code points."""
    return F.length(text)


def sha256_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest, to shuffle and compare instead of the full text."""
    return F.unhex(F.sha2(text, 256))
