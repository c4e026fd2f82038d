"""Column expressions for statement text: missing markers, white space, keys."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from kontobook.schema import NULL_TOKENS

# All characters with the Unicode White_Space property: tabs, no-break spaces and ideographic spaces count.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# A Java regex fragment.
WORD_CHAR = r"[\p{L}\p{N}_]"


def null_tokens(c: Column) -> Column:
    """The field, or null when it is null or a whole-field missing marker."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def is_missing(c: Column) -> Column:
    """True when the raw field is null or a whole-field missing marker."""
    return c.isNull() | c.isin(*NULL_TOKENS)


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(c, F.lit(_WHITE_SPACE))


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def normalized_text(c: Column) -> Column:
    """Lower-cased, edge-stripped text; null when missing or blank."""
    return blank_to_null(F.lower(strip_unicode(null_tokens(c))))


def match_text(partner_name: Column, booking_details: Column) -> Column:
    """Text the keyword rules are matched against.

    The partner name, lower-cased and stripped; the booking details the same
    way only when the partner is missing or blank; otherwise ''.
    """
    return F.coalesce(normalized_text(partner_name), normalized_text(booking_details), F.lit(""))


def partner_key(partner_name: Column) -> Column:
    """Counterparty key: lower-cased, edge-stripped partner name, '' when absent.

    Inner spacing is kept, so differently spaced spellings stay apart.
    """
    return F.coalesce(normalized_text(partner_name), F.lit(""))


def is_word_char(ch: str) -> bool:
    """Letter, digit (any Unicode number) or underscore."""
    return ch == "_" or unicodedata.category(ch)[0] in ("L", "N")


def java_quote(s: str) -> str:
    """Literal-quote a string for a Java regex, like java.util.regex.Pattern.quote."""
    if "\\E" not in s:
        return "\\Q" + s + "\\E"
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def keyword_regex(keyword: str) -> str:
    """Java regex finding ``keyword`` as a whole word.

    No word character may touch the keyword on a side where the keyword itself
    begins or ends with a word character; where it begins or ends with any
    other character, a word character must touch it on that side instead (the
    behaviour of ``\\b`` around a literal).
    """
    if keyword == "":
        return f"(?<!{WORD_CHAR})(?!{WORD_CHAR})"
    before = f"(?<!{WORD_CHAR})" if is_word_char(keyword[0]) else f"(?<={WORD_CHAR})"
    after = f"(?!{WORD_CHAR})" if is_word_char(keyword[-1]) else f"(?={WORD_CHAR})"
    return before + java_quote(keyword) + after
