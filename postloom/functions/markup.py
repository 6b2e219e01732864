"""HTML element selection using Spark's built-in regex functions, so pages never leave the JVM.

An *element* is a string: a start tag and everything up to its end tag. ``parse_html`` converts a raw page
to an element, and the other functions read an element or select its descendants. Start and end tags are
annotated with their depth, so an element ends at the next end tag with the same name and depth, regardless
of nesting. An unclosed element extends to the end of the element it was selected from. Repeated groups in
the patterns are possessive to prevent stack overflows on long or malformed pages.
"""

import html
import re
from collections.abc import Sequence
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    conv,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from postloom.functions.expressions import ColumnOrName, nested_literal, let
from postloom.functions.text import SPACE_PATTERN, or_empty, trimmed

TAG_NAME_PATTERN = "[a-z][a-z0-9]*+"
TAG_TAIL_PATTERN = r"""(?:[^<>"']+|"[^"]*"|'[^']*')*+>"""
TAG_PATTERN = f"</?[a-zA-Z]{TAG_TAIL_PATTERN}"
ATTRIBUTE_PATTERN = r"""[\s/]*+[^\s/<>=]++(?:\s*+=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*))?+"""
ATTRIBUTE_VALUE_PATTERN = r"""["']?+((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
# Comments, declarations, scripts and style sheets.
NON_RENDERED_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|[!?][^>]*+>?|(script|style)[\s/>].*?(?:</\1\s*+>|\z))"
)

# Markup characters stay escaped until a value is read. The ampersand comes last to avoid double unescaping.
MARKUP_ESCAPES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#x27;": "'", "&amp;": "&"}
CHAR_REFERENCE_PATTERN = "(?:#[0-9]++|#[xX][0-9a-fA-F]++|[a-zA-Z0-9]++);?+"
# Browsers decode these control codes as the corresponding Windows-1252 characters.
WINDOWS_1252_CODES = range(0x80, 0xA0)

ELEMENT_ID_ATTRIBUTE = "postloom-number"
DEPTH_ATTRIBUTE = "_depth"


def parse_html(page: ColumnOrName, tags: Sequence[str] = (TAG_NAME_PATTERN,)) -> Column:
    """Parse a raw page or fragment into a single element, dropping non-rendered content.

    Pass the ``tags`` that will be selected to skip computing depths for all other tags.
    """
    visible_html = regexp_replace(page, NON_RENDERED_PATTERN, "<br>")
    parts = split(
        concat(lit("<html>"), visible_html), f"&(?!amp;)(?={CHAR_REFERENCE_PATTERN})"
    )
    decoded = transform(
        parts,
        lambda part, index: when(index == 0, part).otherwise(_decode_reference(part)),
    )
    return _with_depths(array_join(decoded, ""), tags)


def select_all(element: ColumnOrName, tag: str, *classes: str) -> Column:
    """Return the descendants matching ``tag`` and all ``classes``, in document order."""
    start = _start_tag_pattern(tag, classes)
    pattern = rf"\G{_skip_until_pattern(start)}(?=({_element_pattern(start, tag)})){TAG_PATTERN}"
    return regexp_extract_all(element, lit(pattern), 1)


def select_first(element: ColumnOrName, tag: str, *classes: str) -> Column:
    """Return the first descendant matching ``tag`` and all ``classes``, or an empty string if none match."""
    start = _start_tag_pattern(tag, classes)
    return regexp_extract(
        element, rf"\A{_skip_until_pattern(start)}({_element_pattern(start, tag)})", 1
    )


def remove_elements(element: ColumnOrName, tag: str) -> Column:
    """Remove all descendants matching ``tag``, including their content."""
    start = _start_tag_pattern(tag)
    return regexp_replace(
        element,
        rf"\G({_skip_until_pattern(start)}){_element_pattern(start, tag)}",
        "$1",
    )


def with_element_ids(element: ColumnOrName, tag: str) -> Column:
    """Add a unique ``ELEMENT_ID_ATTRIBUTE`` to each descendant matching ``tag``."""

    def prepend_tag_with_id(part: Column, index: Column) -> Column:
        return when(index == 0, part).otherwise(
            concat(lit(f"<{tag} {ELEMENT_ID_ATTRIBUTE}="), index, part)
        )

    return array_join(
        transform(split(element, f"<{_tag_name_pattern(tag)}"), prepend_tag_with_id), ""
    )


def get_element_ids(element: ColumnOrName) -> Column:
    """Return the IDs that ``with_element_ids`` assigned to the element and its descendants."""
    return regexp_extract_all(element, lit(f" {ELEMENT_ID_ATTRIBUTE}=([0-9]+)"), 1)


def get_attribute(element: ColumnOrName, name: str) -> Column:
    """Return the decoded attribute value, or an empty string if the attribute or element is missing."""
    return _unescape(
        regexp_extract(
            element,
            rf"\A<\w++{_attribute_prefix_pattern(name)}{ATTRIBUTE_VALUE_PATTERN}",
            1,
        )
    )


def get_rendered_text(element: ColumnOrName) -> Column:
    """Return the element's visible text without leading or trailing whitespace."""
    return trimmed(_unescape(regexp_replace(element, TAG_PATTERN, "")))


def get_stripped_text(element: ColumnOrName) -> Column:
    """Trim each of the element's text nodes and concatenate them without a separator."""
    padded_tags = (
        f"(?<!{SPACE_PATTERN}){SPACE_PATTERN}*+(?:{TAG_PATTERN}{SPACE_PATTERN}*+)++"
    )
    return trimmed(_unescape(regexp_replace(element, padded_tags, "")))


def _tag_name_pattern(tag: str) -> str:
    return rf"(?i:{tag})(?=[\s/>])"


def _attribute_prefix_pattern(name: str) -> str:
    """Build a regex matching from the end of a tag name up to the value of its first ``name`` attribute."""
    name_pattern = rf"[\s/]*+(?i:{name})"
    return rf"(?:(?!{name_pattern}[\s/=>]){ATTRIBUTE_PATTERN})*+{name_pattern}\s*+=\s*+"


def _start_tag_pattern(tag: str, classes: Sequence[str] = ()) -> str:
    """Build a regex matching a start tag with all ``classes``, excluding the root element's own tag."""
    preceding_classes = r"""(?:"(?:[^"]*\s)?|'(?:[^']*\s)?)?"""
    lookaheads = (
        rf"""(?={_attribute_prefix_pattern("class")}{preceding_classes}{re.escape(name)}[\s"'>])"""
        for name in classes
    )
    return rf"(?!\A)<{_tag_name_pattern(tag)}{''.join(lookaheads)}{TAG_TAIL_PATTERN}"


def _skip_until_pattern(stop: str) -> str:
    """Build a regex consuming text and whole tags up to ``stop``, so ``stop`` never matches inside an attribute."""
    return f"(?:[^<]+|(?!{stop})(?:{TAG_PATTERN}|<))*+"


def _element_pattern(start: str, tag: str) -> str:
    """Build a regex matching a start tag and its content up to the end tag at the same depth."""
    end = rf"</(?i:{tag}) {DEPTH_ATTRIBUTE}=\k<depth> "
    return rf"(?=<[^>]*? {DEPTH_ATTRIBUTE}=(?<depth>-?[0-9]++)){start}{_skip_until_pattern(end)}"


def _with_depths(element: Column, tags: Sequence[str]) -> Column:
    """Annotate ``tags`` with their depth: preceding start tags minus preceding end tags of the same name.

    No running sum is needed. After sorting by name, depth follows from a tag's overall position and its
    position among the start or end tags. Names that sort earlier only add a constant offset per name.
    """
    target_pattern = f"</?{_tag_name_pattern('|'.join(tags))}{TAG_TAIL_PATTERN}"
    segments = regexp_extract_all(
        element, lit(rf"\G{TAG_PATTERN}{_skip_until_pattern(target_pattern)}"), 0
    )

    def parse_segment(segment: Column, index: Column) -> Column:
        name = lower(regexp_extract(segment, rf"\A</?((?i:{TAG_NAME_PATTERN}))", 1))
        return struct(name.alias("name"), index.alias("index"), segment.alias("piece"))

    def add_depth_attribute(entry: Column, prefix: str, depth: Column) -> Column:
        tag = entry["tag"]
        rest = substr(tag["piece"], length(tag["name"]) + len(prefix) + 1)
        segment = concat(
            lit(prefix), tag["name"], lit(f" {DEPTH_ATTRIBUTE}="), depth, lit(" "), rest
        )
        return struct(tag["index"].alias("index"), segment.alias("piece"))

    def rebuild_element(sorted_tags: Column) -> Column:
        starts = F.filter(
            sorted_tags, lambda entry: ~entry["tag"]["piece"].startswith("</")
        )
        ends = F.filter(
            sorted_tags, lambda entry: entry["tag"]["piece"].startswith("</")
        )
        starts = transform(
            starts,
            lambda entry, index: add_depth_attribute(
                entry, "<", 2 * index - entry["place"]
            ),
        )
        ends = transform(
            ends,
            lambda entry, index: add_depth_attribute(
                entry, "</", entry["place"] - 2 * index - 1
            ),
        )
        return array_join(sort_array(concat(starts, ends))["piece"], "")

    sorted_tags = sort_array(transform(segments, parse_segment))
    return let(
        transform(
            sorted_tags, lambda tag, pos: struct(tag.alias("tag"), pos.alias("place"))
        ),
        rebuild_element,
    )


def _decode_reference(part: Column) -> Column:
    """Decode the character reference at the start of ``part``, whose ampersand has already been removed."""
    # Map lookups are linear scans, so put the most commonly used (Latin) characters first.
    named_entities = {
        name: html.escape(html5[name]) for name in sorted(html5, key=html5.get)
    }

    def decode(reference: Column) -> Column:
        digits = btrim(reference, lit("#xX;"))
        is_hex = reference.rlike(r"\A#[xX]0*+\p{XDigit}{1,6}\b")
        code = when(is_hex, conv(digits, 16, 10)).otherwise(digits).try_cast("int")
        character = when(
            reference.startswith("#"), let(code, _decode_code_point)
        ).otherwise(
            try_element_at(
                nested_literal(named_entities, "map<string, string>"), reference
            )
        )
        return concat(character, substr(part, length(reference) + 1))

    return coalesce(
        let(regexp_extract(part, CHAR_REFERENCE_PATTERN, 0), decode),
        concat(lit("&"), part),
    )


def _decode_code_point(code: Column) -> Column:
    special_codes = [*map(ord, MARKUP_ESCAPES.values()), *WINDOWS_1252_CODES]
    replacements = {
        code_point: html.escape(html.unescape(f"&#{code_point};"))
        for code_point in special_codes
    }
    is_valid_code = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return coalesce(
        try_element_at(
            nested_literal(replacements, "map<string, string>"), code.cast("string")
        ),
        when(is_valid_code, F.decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32")),
        lit("\N{REPLACEMENT CHARACTER}"),
    )


def _unescape(text: Column) -> Column:
    text = or_empty(text)
    for escape, character in MARKUP_ESCAPES.items():
        text = replace(text, lit(escape), lit(character))
    return text
