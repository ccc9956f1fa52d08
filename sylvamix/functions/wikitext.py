"""Expressions that convert wiki markup to text."""

from collections.abc import Callable
from html.entities import name2codepoint
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftright,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
    zip_with,
)

from sylvamix.functions.columns import ColumnOrName, evaluate_once, to_column
from sylvamix.functions.xml import XML_ESCAPES, decode_escapes


class RewriteRule(NamedTuple):
    """A regex substitution whose replacement is a string or a function of each match.

    For nested constructs, set `bracket` to apply the rule repeatedly, innermost match first.
    """

    pattern: str
    replacement: str | Callable[[Column], Column]
    bracket: str | None = None


# An unclosed comment is captured and restored, so later ones do not each rescan the remaining text.
COMMENT = r"(?s)<!--(?:.*?-->|(?<=(<!--))(.*))"
TEMPLATE = r"\{\{[^{}]*\}\}"
TAG = r"<[A-Za-z/][^<>]*>"
LINK = r"\[\[(?:[^\[\]]*\|)?([^\[\]|]*)\]\]"

STRIPPING_RULES = (
    RewriteRule(COMMENT, "$1$2 "),
    RewriteRule(TEMPLATE, " ", bracket="{"),
    RewriteRule(TAG, " "),
    RewriteRule(LINK, "$1", bracket="["),
    RewriteRule(r"''+|==+", ""),
)

# A single space, by far the most common case, is not matched because it needs no replacement.
WHITE_SPACE_RUN = r" [ \t\r\n]+|[\t\r\n][ \t\r\n]*"

HTML_ESCAPES = {name: chr(code) for name, code in name2codepoint.items()} | XML_ESCAPES
IMAGE_OPTION = (
    r"(?:thumb(?:nail)?|frame(?:d|less)?|border|left|right|center|none|upright"
    r"|\d*x?\d+px|(?:alt|link|upright|class)=[^\[\]|]*)"
)
URL = r"(?:(?:https?:|ftp:)?//|mailto:)[^\s\[\]]+"
CELL_ATTRIBUTES = r"(?:[^|!\n]*=[^|!\n]*\|(?!\|))?"
# Characters with special meaning in markup. They are escaped inside verbatim text.
MARKUP_CHARACTERS = "[]{}<>|!'=*:_-"
VERBATIM_TAGS = "nowiki|pre|math|chem|source|syntaxhighlight"


def _element_pattern(tag_names: str) -> str:
    """Build a regex that matches a complete element.

    Matching stops at the next tag with the same name, so unclosed elements fail fast.
    """
    return rf"(?i)<({tag_names})\b[^<>]*(?<!/)>(?:[^<]++|<(?!/?\1\b))*+</\1\s*>"


def _element_content(element: Column) -> Column:
    return regexp_replace(element, r"\A<[^<>]*>|<[^<>]*>\z", "")


def _escape_verbatim(match: Column) -> Column:
    """Escape an element's content so later rules do not modify it. Return null for a comment."""
    content = regexp_replace(_element_content(match), r"(?<!&)#", "&#35;")
    content = regexp_replace(content, r"(?m)^;", "&#59;")
    for char in MARKUP_CHARACTERS:
        content = replace(content, lit(char), lit(f"&#{ord(char)};"))
    space = when(match.ilike("<nowiki%"), " ").otherwise("&#32;")
    return when(~match.startswith("<!--"), replace(content, lit(" "), space))


def _gallery_to_image_links(element: Column) -> Column:
    """Convert each line of a gallery to a regular image link."""
    line_pattern = r"(?mi)^ *+(?:(?:file|image) *:)?(.+)$"
    return regexp_replace(_element_content(element), line_pattern, "[[File:$1]]")


def _number_list_items(block: Column) -> Column:
    """Number the `#` items of a list, with a separate counter for each nesting level."""

    def make_state(text: Column, counters: Column) -> Column:
        return struct(text.alias("text"), counters.alias("counters"))

    def append_line(acc: Column, line: Column) -> Column:
        def update_state(markers: Column) -> Column:
            depth, is_numbered = length(markers), markers.endswith("#")
            counters = concat(acc["counters"], array_repeat(lit(0), depth))
            number = when(is_numbered, counters[depth - 1] + 1).otherwise(0)
            item = format_string("%d. %s", number, substr(line, depth + 1))
            rendered = concat_ws(
                "\n", acc["text"], when(is_numbered, item).otherwise(line)
            )
            return make_state(
                rendered, array_append(F.slice(counters, 1, depth - 1), number)
            )

        return evaluate_once(regexp_extract(line, r"\A[*#:;]+", 0), update_state)

    initial_state = make_state(lit(None).cast("string"), array(lit(0)))
    return aggregate(split(block, "\n"), initial_state, append_line)["text"]


HIDDEN_CONTENT_RULES = (
    RewriteRule(r"\r\n?", "\n"),
    RewriteRule(
        _element_pattern(VERBATIM_TAGS) + r"|<!--(?s:.*?)(?:-->|\z)", _escape_verbatim
    ),
    RewriteRule(_element_pattern("ref|includeonly|script|style"), ""),
    RewriteRule(r"\{\{\{[^{}]*\}\}\}|" + TEMPLATE, "", bracket="{"),
    RewriteRule(r"__[A-Z]+__", ""),
    RewriteRule(r"(?i)\[\[\s*category\s*:[^\[\]]*\]\]", ""),
    RewriteRule(r"\[\[[a-z]{2,3}(?:-[a-z]+)*+:[^\[\]|]*\]\]", ""),
)
LINK_RULES = (
    RewriteRule(r"(?i)\A\s*#redirect\s*:?\s*", "Redirect to: "),
    RewriteRule(_element_pattern("gallery"), _gallery_to_image_links),
    RewriteRule(rf"\[{URL}(?:[ \t]+([^\[\]\n]*))?\]", "$1"),
    RewriteRule(
        rf"(?i)\[\[\s*(?:file|image)\s*:[^\[\]|]*(?:\|\s*{IMAGE_OPTION}\s*(?=[|\]]))*+",
        "[[",
    ),
    RewriteRule(r"\[\[:", "[["),
    RewriteRule(LINK, "$1", bracket="["),
)
TABLE_RULES = (
    RewriteRule(r"(?m)^[ \t:]*(?:\{\||\|\}).*$", "\n"),
    RewriteRule(r"\n[ \t]*\|\+" + CELL_ATTRIBUTES + r"(.*)", "\n$1\n"),
    RewriteRule(r"(?:\n[ \t]*(?:!|\|(?!-))|\|\||(?<=\s)!!)" + CELL_ATTRIBUTES, "\t"),
    RewriteRule(r"\n+[ \t]*\|-[^\t\n]*", "\n"),
)
LAYOUT_RULES = (
    RewriteRule(r"(?m)^=++ *+(.*[^= \n])? *+=++ *+$", "$1"),
    RewriteRule(r"(?md)^[*:;]*+#.*+(?:\n[*:;]*+#.*+)*+", _number_list_items),
    RewriteRule(r"(?m)^[:;]*[*#][*#:;]*[ ]*", "• "),
    RewriteRule(r"(?m)^(?:[:;]+|-{4,})", ""),
    RewriteRule(r"(?i)<(?:br|hr|/?p|/?div|/?blockquote|/?li|/?tr)\b[^<>]*>", "\n"),
    RewriteRule(TAG, ""),
    RewriteRule(r"''+", ""),
)
SPACING_RULES = (
    RewriteRule(r" {2,}", " "),
    RewriteRule(r" \t ?|\t ", "\t"),
    RewriteRule(r"(?m)^[ \t]+|[ \t]+$", ""),
    RewriteRule(r"\n{3,}", "\n\n"),
    RewriteRule(r"\A\n+|\n+\z", ""),
)


def strip_markup(markup: ColumnOrName) -> Column:
    """Remove comments, templates, tags, emphasis and heading markers, and reduce links to labels."""
    return _rewrite(to_column(markup), STRIPPING_RULES)


def plain_text(markup: ColumnOrName) -> Column:
    """Strip markup and collapse all whitespace to single spaces. Unclosed markup is preserved."""
    return trim(regexp_replace(strip_markup(markup), WHITE_SPACE_RUN, " "))


def rendered_text(markup: ColumnOrName) -> Column:
    """Render markup as the visible page text, preserving lines and paragraphs.

    List items get a bullet or number, table rows become tab-separated lines, and links, images and
    galleries are replaced by their label or caption. Unparsed text, code and formulas are kept
    verbatim. Footnotes, categories and interlanguage links are removed, as are templates, whose
    definitions are not part of the page.
    """
    without_tabs = replace(markup, lit("\t"), lit(" "))
    rules = (
        HIDDEN_CONTENT_RULES + LINK_RULES + TABLE_RULES + LAYOUT_RULES + SPACING_RULES
    )
    return decode_escapes(_rewrite(without_tabs, rules), HTML_ESCAPES)


def _rewrite(text: Column, rules: tuple[RewriteRule, ...]) -> Column:
    for rule in rules:
        if callable(rule.replacement):
            text = _rewrite_matches(text, rule)
            continue
        text = regexp_replace(text, rule.pattern, rule.replacement)
        if rule.bracket:
            text = _rewrite_until_stable(text, rule)
    return text


def _rewrite_matches(text: Column, rule: RewriteRule) -> Column:
    def rewrite(source: Column) -> Column:
        matches = regexp_extract_all(source, lit(rule.pattern), 0)
        unmatched = split(source, rule.pattern)
        replacements = transform(matches, rule.replacement)
        return array_join(
            zip_with(unmatched, replacements, lambda a, b: concat_ws("", a, b)), ""
        )

    return evaluate_once(text, rewrite)


def _rewrite_until_stable(text: Column, rule: RewriteRule) -> Column:
    def make_state(current_text: Column, needs_rewrite: Column) -> Column:
        return struct(current_text.alias("text"), needs_rewrite.alias("unsettled"))

    def rewrite_once(acc: Column, _: Column) -> Column:
        next_state = evaluate_once(
            regexp_replace(acc["text"], rule.pattern, rule.replacement),
            lambda new_text: make_state(
                new_text,
                (new_text != acc["text"]) & new_text.contains(rule.bracket * 2),
            ),
        )
        return when(acc["unsettled"], next_state).otherwise(acc)

    def rewrite_nested(source: Column) -> Column:
        # Each rewrite removes two opening brackets, so their count bounds the nesting depth.
        n_brackets = octet_length(source) - octet_length(
            replace(source, lit(rule.bracket))
        )
        iterations = array_repeat(lit(0), shiftright(n_brackets, 1))
        return aggregate(iterations, make_state(source, lit(True)), rewrite_once)[
            "text"
        ]

    return evaluate_once(text, rewrite_nested)
