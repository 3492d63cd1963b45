"""Text helpers for translation strings and page text.

Regular expressions spell out their character classes (Java's ``\\s`` misses
NBSP), so the same pattern means the same thing on every engine.
"""

from __future__ import annotations

import functools
import json
import zlib
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edge characters trimmed from translatable strings: space, tab, CR, LF, NUL,
# vertical tab, NBSP, and the literal entity '&nbsp;'.
EDGE_RUN = r"(?:[ \t\r\n\x00\x0B\xA0]|&nbsp;)+"

# Characters that alone do not make a string worth translating: the blanks
# above, U+FFFD, digits and this punctuation: . , / ` ~ ! @ # $ € £ % ^ & * ( ) : ; - _ = + [ ] { } \ | ? < > ' "
NON_TEXT_CLASS = r"[ \t\r\n\x00\x0B\xA0\x{FFFD}0-9.,/`~!@#$\x{20AC}\x{A3}%^&*():;\-_=+\[\]{}\\|?<>'\"]"


def full_trim(c: Column) -> Column:
    """Remove leading and trailing runs of blanks, NBSP and '&nbsp;' until nothing changes.

    Trimming blanks and then one NBSP per side, repeated until stable,
    removes exactly the maximal edge runs of those tokens, so one anchored
    pattern per side gives the same result in one pass.
    """
    return F.regexp_replace(F.regexp_replace(c, "^" + EDGE_RUN, ""), EDGE_RUN + r"\z", "")


REFERENCE = r"&#(?:[xX][0-9a-fA-F]+|[0-9]+);?|&[A-Za-z][A-Za-z0-9]*;?"
NAME_LISTS = 512  # the names are spread over short lists, so a look-up reads about five of them


@functools.cache
def _named_characters() -> str:
    """The HTML standard's names and, as ``#128`` to ``#159``, the numbers that mean Windows-1252 characters.

    As JSON: a name is in the list that its CRC-32 points to."""
    numbers = {f"#{n}": bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)}
    lists = [{} for _ in range(NAME_LISTS)]
    for name, character in (html5 | numbers).items():
        lists[zlib.crc32(name.encode()) % NAME_LISTS][name] = character
    return json.dumps(lists)


def _character(code: Column) -> Column:
    """The character of a code point; U+FFFD for 0, surrogates and numbers beyond the last code point."""
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    # The byte order mark in front keeps the decoder from taking U+FEFF itself for one.
    data = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(F.when(valid, code).otherwise(0xFFFD)), 8, "0")))
    return F.decode(data, "UTF-32")


def _decoded(reference: Column) -> Column:
    """One character reference decoded; a name without ``;`` may go on with ordinary letters."""
    body = F.substring(reference, 2, 1 << 30)
    digits = F.regexp_extract(reference, "^&#[xX]?0*([0-9a-fA-F]*)", 1)
    short = F.substring(digits, 1, 8)  # eight digits are beyond the last code point already
    code = F.coalesce(F.when(F.lower(F.substring(body, 2, 1)) == "x", F.conv(short, 16, 10))
                      .otherwise(F.conv(short, 10, 10)).cast("long"), F.lit(0))
    numeric = F.startswith(body, F.lit("#"))
    # Names that need no ';' have two to six letters.
    names = F.when(numeric, F.array(F.concat(F.lit("#"), code.cast("string")))) \
        .otherwise(F.array(body, *[F.substring(body, 1, n) for n in range(6, 1, -1)]))
    lists = F.from_json(F.lit(_named_characters()), "array<map<string,string>>")
    found = F.get(F.filter(
        F.transform(names, lambda n: F.struct(n.alias("name"), F.get(lists, (F.crc32(n) % NAME_LISTS).cast("int"))[n].alias("is"))),
        lambda x: x["is"].isNotNull()), F.lit(0))
    return (F.when(numeric, F.coalesce(found["is"], _character(code)))
            .otherwise(F.coalesce(F.concat(found["is"], F.substring(body, F.length(found["name"]) + 1, F.lit(1 << 30))), reference)))


def decode_entities(c: Column) -> Column:
    """Decode HTML character references as in text content (the HTML standard's named
    references with longest match, decimal and hex references with the Windows-1252 map
    for 0x80-0x9F and U+FFFD for invalid code points).

    The text is cut at its references, and each is decoded on its own, so nothing is decoded twice."""
    between = F.split(c, REFERENCE, -1)
    references = F.transform(F.regexp_extract_all(c, F.lit(REFERENCE), 0), _decoded)
    joined = F.array_join(F.zip_with(between, references, lambda text, r: F.concat(text, F.coalesce(r, F.lit("")))), "")
    return F.when(c.contains("&"), joined).otherwise(c)


def translatable(c: Column) -> Column:
    """Full trim, then '' when only blanks, digits and punctuation remain after decoding."""
    trimmed = full_trim(c)
    decoded = decode_entities(trimmed)
    return F.when(decoded.rlike("^" + NON_TEXT_CLASS + r"*\z"), F.lit("")).otherwise(trimmed)


def tokens(c: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(c), F.lit(r"[\p{L}\p{Nd}]+"), 0)
