"""Decoding, splitting and normalising text. ``text`` is a column name or an SQL expression."""

import codecs
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    expr,
    lower,
    make_valid_utf8,
    transform,
    translate,
    trim,
    when,
)

# Captures the contents of a quoted field. An unterminated quote extends to the end of the line.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


def get_code_page_characters(code_page: str) -> str:
    """Return the 256 characters of a single-byte code page.

    As on Windows, an unassigned byte maps to the control character with the same code point.
    """
    decoder = codecs.getincrementaldecoder(code_page)
    characters = []
    for byte in range(256):
        try:
            characters.append(decoder().decode(bytes([byte])))
        except UnicodeDecodeError:
            characters.append(chr(byte))
    if not all(characters):
        raise ValueError(f"{code_page} is not a single-byte code page")
    return "".join(characters)


def is_utf8(encoding: str) -> bool:
    return codecs.lookup(encoding).name == "utf-8"


def build_character_class(characters: Iterable[str]) -> str:
    """Build a regex character class matching exactly these characters, without the brackets."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in characters)


def _get_latin1_differences(code_page: str) -> dict[str, str]:
    """Map Latin-1 characters to the code page's characters at the bytes where they differ.

    Latin-1 is the only code page Spark supports, so others require character translation.
    """
    characters = enumerate(get_code_page_characters(code_page))
    return {
        chr(byte): character for byte, character in characters if character != chr(byte)
    }


def _translate_characters(text: Column, replacements: Mapping[str, str]) -> Column:
    if not replacements:
        return text
    translated = translate(text, "".join(replacements), "".join(replacements.values()))
    return when(
        text.rlike(f"[{build_character_class(replacements)}]"), translated
    ).otherwise(text)


def decode(raw_bytes: Column, encoding: str) -> Column:
    """Decode bytes from UTF-8 or any single-byte code page."""
    if is_utf8(encoding):
        return make_valid_utf8(raw_bytes.cast("string"))
    return _translate_characters(
        F.decode(raw_bytes.cast("binary"), "ISO-8859-1"),
        _get_latin1_differences(encoding),
    )


def encode(text: Column, code_page: str) -> Column:
    """Encode text in a single-byte code page, which must support every character in the text."""
    to_latin1 = {
        character: latin1_char
        for latin1_char, character in _get_latin1_differences(code_page).items()
    }
    return F.encode(_translate_characters(text, to_latin1), "ISO-8859-1")


def split_fields(line: str) -> Column:
    """Split a TSV line into fields. A quoted field may contain tabs and doubled quotes."""
    return expr(rf"""
        CASE WHEN contains({line}, '"') THEN transform(
            regexp_extract_all(concat('\t', {line}), r'\t((?:{_QUOTED_FIELD_PATTERN})?[^\t]*+)', 1),
            field -> if(
                startswith(field, '"'),
                concat(
                    replace(regexp_extract(field, r'^{_QUOTED_FIELD_PATTERN}', 1), '""', '"'),
                    regexp_replace(field, r'^{_QUOTED_FIELD_PATTERN}', '')),
                field))
        ELSE split({line}, '\t', -1) END
    """)


def concat_escaped(columns: Iterable[str]) -> Column:
    """Concatenate string columns into a collision-free composite key.

    Values are tab-delimited, with tabs and backslashes escaped. A single backslash encodes null.
    """
    escaped = (
        rf"replace(replace({text}, '\\', '\\\\'), '\t', '\\t')" for text in columns
    )
    return concat_ws("\t", *(expr(rf"coalesce({text}, '\\')") for text in escaped))


def parse_header_names(header: str) -> Column:
    """Parse a header line into trimmed, lowercase column names."""
    return transform(split_fields(header), lambda name: lower(trim(name)))


def fold(text: str) -> Column:
    """Normalise the case, accents, whitespace and punctuation of a person or place name.

    Return null if no letters or digits remain.
    """
    unaccented = f"translate(upper({text}), 'ÁÉÍÓÚÜÑ', 'AEIOUUN')"
    return expr(f"nullif(trim(regexp_replace({unaccented}, '[^A-Z0-9]+', ' ')), '')")


def plate(text: str = "dominio") -> Column:
    """Normalise a licence plate to uppercase letters and digits; null if there are none."""
    return expr(f"nullif(upper(regexp_replace({text}, '[^A-Za-z0-9]+', '')), '')")


def normalize_declared_name() -> Column:
    """Return the normalised full name from an application form: surname, then given names."""
    return fold("concat_ws(' ', apellido_orig, nombre_orig)")
