"""Expressions that extract records from XML text that may be truncated or malformed."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    get,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    split,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from sylvamix.functions.columns import ColumnOrName, evaluate_once

# The five predefined XML entities.
XML_ESCAPES = {"lt": "<", "gt": ">", "amp": "&", "quot": '"', "apos": "'"}

# Non-greedy match of any content. Skipping possessively to the first tag is four times faster.
CONTENT = r"[^<]*+(?s:.*?)"
ESCAPE_NAME = r"\A(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"


def spans(xml: ColumnOrName, tag: str) -> Column:
    """Extract every substring from `<tag>` to the next `</tag>`, including the tags, in order."""
    # An unclosed tag consumes the remaining input, so later ones do not each rescan it.
    matches = regexp_extract_all(xml, lit(f"(?s)<{tag}>(?:.*?</{tag}>|.*)"), 0)
    return F.filter(matches, lambda span: span.endswith(f"</{tag}>"))


def element_text(xml: ColumnOrName, tag: str) -> Column:
    """Return the decoded content of the first complete `tag` element, or null if there is none."""
    # If the first start tag is unclosed, so are later ones: only a self-closing element can match.
    start_pattern = rf"(?s:.*?)<{tag}(?:\s[^<>]*?)?"
    pattern = (
        rf"\A(?>{start_pattern}/?>)(?:(?<=/>)|({CONTENT})</{tag}>|{start_pattern}/>)"
    )
    return decode_escapes(get(regexp_extract_all(xml, lit(pattern), 1), 0))


def decode_escapes(text: Column, entities: Mapping[str, str] = XML_ESCAPES) -> Column:
    """Decode `&name;`, `&#10;` and `&#xA;` in a single pass. Unknown entities are left unchanged."""
    entity_map = from_json(lit(json.dumps(dict(entities))), "map<string,string>")

    def decode_entity(segment: Column, name: Column) -> Column:
        character = when(
            name.startswith("#"), _decode_numeric_reference(name)
        ).otherwise(try_element_at(entity_map, name))
        decoded = concat(character, substr(segment, length(name) + 2))
        return coalesce(decoded, concat(lit("&"), segment))

    def decode_segment(segment: Column, index: Column) -> Column:
        unescaped = evaluate_once(
            regexp_extract(segment, ESCAPE_NAME, 1),
            lambda name: decode_entity(segment, name),
        )
        return when(index == 0, segment).otherwise(unescaped)

    return array_join(transform(split(text, "&"), decode_segment), "")


def _decode_numeric_reference(name: Column) -> Column:
    digits = when(name.ilike("#x%"), conv(substr(name, lit(3)), 16, 10))
    code_point = digits.otherwise(substr(name, lit(2))).cast("int")
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return when(is_valid, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32"))
