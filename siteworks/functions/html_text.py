"""Page text statistics and cleaning with regular expressions.

Blank means Unicode White_Space, spelled out so every engine agrees:
tab..CR, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
U+202F, U+205F, U+3000.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BLANK_CLASS = f"[{BLANK}]"
NON_BLANK_CLASS = f"[^{BLANK}]"

# Characters dropped before counting words: U+0021-0040, U+005B-0060,
# U+007B-007E, U+0080-00BF, U+00D7, U+00F7, U+2000-2BFF, U+2E00-2E7F.
DROPPED_CLASS = "[\\x{21}-\\x{40}\\x{5B}-\\x{60}\\x{7B}-\\x{7E}\\x{80}-\\x{BF}\\x{D7}\\x{F7}\\x{2000}-\\x{2BFF}\\x{2E00}-\\x{2E7F}]"

TAG = r"</?[A-Za-z][^>]*>"
COMMENT = r"(?s)<!--.*?-->"


def word_count(html: Column) -> Column:
    """Words in page HTML after removing markup, entities, digits and punctuation."""
    t = F.concat(html, F.lit("\n"))
    t = F.regexp_replace(t, TAG, "\n")
    t = F.regexp_replace(t, COMMENT, "")
    t = F.regexp_replace(t, "(?i)&nbsp;|&#160;", " ")
    t = F.regexp_replace(t, f"&{NON_BLANK_CLASS}+?;", "")
    t = F.regexp_replace(t, "--|\u2014", " ")
    t = F.regexp_replace(t, DROPPED_CLASS, "")
    n = F.regexp_count(t, F.lit(NON_BLANK_CLASS + BLANK_CLASS))
    return F.when(F.coalesce(F.trim(html), F.lit("")) == "", F.lit(0)).otherwise(n).cast("bigint")


def reading_minutes(words: Column, wpm: int) -> tuple[Column, Column, Column]:
    """(minutes, min_minutes, max_minutes): max(1, round(words / wpm)) and the x0.8 and
    x1.2 range, the upper end raised by 1 when both ends are equal."""
    per = words / F.lit(float(wpm))
    minutes = F.greatest(F.lit(1), F.round(per).cast("int"))
    lo = F.greatest(F.lit(1), F.round(per * 0.8).cast("int"))
    hi = F.greatest(F.lit(1), F.round(per * 1.2).cast("int"))
    return minutes, lo, F.when(hi == lo, hi + 1).otherwise(hi)


def words_of(text: Column) -> Column:
    """Words of text with tags removed: split on blank runs, empty words dropped."""
    stripped = F.regexp_replace(text, "<[^>]*>", "")
    return F.filter(F.split(stripped, BLANK_CLASS + "+"), lambda w: w != "")


def excerpt(text: Column, n: int) -> tuple[Column, Column]:
    """(excerpt, words_total): the first n words joined by spaces, '…' when cut."""
    words = words_of(F.coalesce(text, F.lit("")))
    total = F.size(words)
    head = F.array_join(F.slice(words, 1, n), " ")
    return F.when(total > n, F.concat(head, F.lit("…"))).otherwise(head), total.cast("bigint")


def _nonchar_class() -> str:
    planes = "".join(f"\\x{{{p:X}FFFE}}\\x{{{p:X}FFFF}}" for p in range(1, 17))
    return f"[\\x{{FDD0}}-\\x{{FDEF}}\\x{{FFFE}}\\x{{FFFF}}{planes}]"


NONCHARACTER_CLASS = _nonchar_class()
# Every noncharacter lies in one of these two ranges; text with none of them skips the full count.
NONCHARACTER_RANGES = "[\\x{FDD0}-\\x{FDEF}\\x{FFFE}-\\x{10FFFF}]"


def noncharacters(text: Column) -> Column:
    count = F.regexp_count(text, F.lit(NONCHARACTER_CLASS)).cast("bigint")
    return F.when(text.rlike(NONCHARACTER_RANGES), count).otherwise(F.lit(0).cast("bigint"))


def repair_noncharacters(text: Column) -> Column:
    return F.regexp_replace(text, NONCHARACTER_CLASS, "\ufffd")


def utf8_checks(raw: Column) -> tuple[Column, Column]:
    """(valid, repaired) for text that arrives as bytes: whether the bytes are valid UTF-8,
    and the text with each invalid sequence replaced by U+FFFD."""
    return F.is_valid_utf8(raw), F.make_valid_utf8(raw)
