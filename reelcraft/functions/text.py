"""Column expressions for cleaning text; all run inside the JVM."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, en quad .. hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a Java regex character class body.
WS_CLASS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# A UTF-8 en dash decoded as Mac Roman, as found in some year labels.
MISDECODED_DASH = "‚Äì"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner white space stays."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col, F.lit(UNICODE_WHITESPACE))


def repair_dash(c: Column | str) -> Column:
    """Replace the mis-decoded en dash by a plain hyphen."""
    col = F.col(c) if isinstance(c, str) else c
    return F.replace(col, F.lit(MISDECODED_DASH), F.lit("-"))


def null_to_na(c: Column | str) -> Column:
    """The catalogue's sentinel for missing text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit("NA"))


def split_ws(c: Column) -> Column:
    """Split at every white-space character and drop empty pieces."""
    return F.filter(F.split(c, f"[{WS_CLASS}]"), lambda t: t != F.lit(""))


# All names with their characters as one text, which costs a query less to plan than hundreds of literals.
NAMED_CHARACTERS = "\n".join(f"{name} {chr(code)}" for name, code in {**name2codepoint, "apos": 39}.items())


def _character(code: Column) -> Column:
    """The character of a code point; the replacement character where there is none."""
    valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    known = F.when(valid, code).otherwise(F.lit(0xFFFD))
    return F.decode(F.unhex(F.lpad(F.hex(known), 8, "0")), "UTF-32")


def _decode_reference(part: Column) -> Column:
    """``part`` with the character reference that it starts with, if any, decoded."""
    name = F.regexp_extract(part, r"^&(#[0-9]{1,9}|#[xX][0-9a-fA-F]{1,7}|[A-Za-z][A-Za-z0-9]*);", 1)
    names = F.str_to_map(F.lit(NAMED_CHARACTERS), F.lit("\n"), F.lit(" "))
    digits = F.regexp_extract(name, "([0-9a-fA-F]+)$", 1)
    char = (
        F.when(name.rlike("^#[xX]"), _character(F.conv(digits, 16, 10).cast("bigint")))
        .when(name.startswith("#"), _character(digits.try_cast("bigint")))
        .when(name != "", F.try_element_at(names, name))
    )
    return F.coalesce(F.concat(char, F.substr(part, F.length(name) + 3)), part)


# References that nearly all pages stick to, '&amp;' last, so that what it gives isn't decoded again.
COMMON_REFERENCES = {"&#39;": "'", "&quot;": '"', "&lt;": "<", "&gt;": ">", "&amp;": "&"}


def decode_entities(c: Column) -> Column:
    """Decode numeric and standard named HTML character references, each once."""
    others = "&(?!" + "|".join(reference[1:] for reference in COMMON_REFERENCES) + ")"

    def decode(text: Column) -> Column:
        common = text
        for reference, character in COMMON_REFERENCES.items():
            common = F.replace(common, F.lit(reference), F.lit(character))
        parts = F.transform(F.split(text, "(?=&)"), _decode_reference)
        return F.when(~text.contains("&"), text).when(~text.rlike(others), common).otherwise(F.array_join(parts, ""))

    return F.transform(F.array(c), decode)[0]  # the search behind c runs once, not at every mention


def html_text(c: Column) -> Column:
    """Inner text of an HTML fragment: tags removed, entities decoded, outer space stripped."""
    return strip_ws(decode_entities(F.regexp_replace(c, r"<[^>]*>", "")))
