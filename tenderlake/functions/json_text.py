"""Split and edit JSON as raw text, so that untouched values are preserved verbatim.

Parsed values do not always round-trip: a 43-digit integer is rounded, and ``1e400`` becomes the
string ``"Infinity"``. The regexes here only locate value boundaries and leave validation to the
parser. They support ``MAX_DEPTH`` levels of nesting. For deeper input, a running bracket count
determines which brackets to mask before matching.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    coalesce,
    concat,
    concat_ws,
    element_at,
    expr,
    instr,
    json_array_length,
    lit,
    octet_length,
    parse_json,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

MAX_DEPTH = 32
# Well below the parser's limits: 1,000 levels, 1,000-digit numbers and 50,000-character keys.
_PARSED_DEPTH = 500
_PARSED_DIGITS = 320
_PARSED_NAME = 10_000

# Every group quantifier is possessive, so matching takes linear time and constant stack space for
# any input length. Runs of a single character class are greedy, which Java scans much faster; the
# token after such a run can never match inside it.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_STRING_CHAR = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_NON_BRACKET_TOKEN = rf'[^"\[\]{{}}]+|{_STRING}'
_INNER_CONTAINER = reduce(
    lambda inner, _: rf"[\[{{](?:{_NON_BRACKET_TOKEN}|{inner})*+[\]}}]",
    range(MAX_DEPTH - 1),
    "(?!)",
)
_CONTAINER = rf"[\[{{](?:{_NON_BRACKET_TOKEN}|{_INNER_CONTAINER})*+[\]}}]"
_VALUE = rf'(?:{_STRING}|{_CONTAINER}|[^ \t\r\n,"\[\]{{}}]++)'
_KEY_VALUE_PAIR = rf"{_STRING}{_WHITESPACE}:{_WHITESPACE}{_VALUE}"
_NEXT_MEMBER = rf"(?:\A{_WHITESPACE}\{{|\G(?!\A),){_WHITESPACE}"
# Matches through the next bracket of a deeply nested value, or to the end of the input.
_CHUNK = rf"(?:{_NON_BRACKET_TOKEN}|{_INNER_CONTAINER})*+(?:[\[\]{{}}]|(?s:.*+))"
# These control characters never occur in valid JSON, so they are safe placeholders for brackets.
_BRACKETS, _HIDDEN = "[]{}", "\x01\x02\x03\x04"


def _object_pattern(member_pattern: str) -> str:
    return rf"\A{_WHITESPACE}\{{(?:{_WHITESPACE}(?:{member_pattern}){_WHITESPACE},?)*+{_WHITESPACE}\}}{_WHITESPACE}\z"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once."""
    return transform(array(value), func)[0]


def _apply_sql_expr(sql_expr: str, text: Column) -> Column:
    """Apply a SQL expression to ``text``. Nested functions are much cheaper to build this way."""
    return call_function("transform", array(text), expr(f"text -> {sql_expr}"))[0]


def _translate_sql(text: str, from_chars: str, to_chars: str) -> str:
    """Build SQL that replaces each of ``from_chars`` with the corresponding one in ``to_chars``."""
    for from_char, to_char in zip(from_chars, to_chars):
        text = f"replace({text}, '{from_char}', '{to_char}')"
    return text


def _transform_chunks_sql(open_expr: str, close_expr: str) -> str:
    """Build SQL that splits deeply nested JSON into chunks, transforms them and joins the results.

    Each chunk ends in one bracket: ``open_expr`` handles opening ones and ``close_expr`` the rest.
    Both receive the chunk as ``piece``, with its index ``i`` and ``text``, and return an array of
    ``(level, i, text)`` structs, by which the output is sorted. If ``k`` earlier chunks end in the
    same kind of bracket, its nesting ``{depth}`` is ``2k - i`` (opening) or ``i - 2k - 1``
    (closing), so no running sum is needed.
    """
    is_opening = "(endswith(piece.text, '[') OR endswith(piece.text, '{'))"
    return f"""array_join(sort_array(flatten(transform(
        array(transform(
            regexp_extract_all(text, r'{_CHUNK}', 0),
            (found, i) -> named_struct('i', i, 'text', found))),
        pieces -> concat(
            transform(filter(pieces, piece -> {is_opening}),
                (piece, k) -> {open_expr.replace("{depth}", "(2 * k - piece.i)")}),
            transform(filter(pieces, piece -> NOT {is_opening}),
                (piece, k) -> {close_expr.replace("{depth}", "(piece.i - 2 * k - 1)")}))
    )[0])).text, '')"""


def _fragment_struct_sql(level: str, text: str) -> str:
    return f"named_struct('level', {level}, 'i', piece.i, 'text', {text})"


def _is_within_max_depth(text: Column) -> Column:
    without_open_brackets = replace(replace(text, lit("[")), lit("{"))
    has_few_brackets = (
        octet_length(text) - octet_length(without_open_brackets) <= MAX_DEPTH
    )
    return has_few_brackets | text.rlike(
        rf"\A(?:{_NON_BRACKET_TOKEN}|{_CONTAINER})*+\z"
    )


def _mask_nested_brackets(text: Column) -> Column:
    """Mask deeply nested brackets, keeping those of the root value and its direct children."""
    masked_sql = f"IF({{depth}} >= 2, {_translate_sql('piece.text', _BRACKETS, _HIDDEN)}, piece.text)"
    chunk_expr = f"array({_fragment_struct_sql('0', masked_sql)})"
    # A placeholder already in the input makes it invalid, and must not be unmasked into a bracket.
    return _apply_sql_expr(
        _transform_chunks_sql(chunk_expr, chunk_expr),
        regexp_replace(text, f"[{_HIDDEN}]", "\x05"),
    )


def _unmask_brackets(text: Column) -> Column:
    return _apply_sql_expr(_translate_sql("text", _HIDDEN, _BRACKETS), text)


def _extract_matches(text: Column, pattern: str, end: str | None = None) -> Column:
    """Extract group 1 of every match of a pattern over JSON values, however deeply they nest.

    If the last match equals ``end``, the whole input was consumed and the depth check is skipped.
    """

    def extract(json_col: Column) -> Column:
        shallow_matches = regexp_extract_all(json_col, lit(pattern), 1)
        deep_matches = transform(
            regexp_extract_all(_mask_nested_brackets(json_col), lit(pattern), 1),
            _unmask_brackets,
        )
        if end is None:
            return when(_is_within_max_depth(json_col), shallow_matches).otherwise(
                deep_matches
            )

        def fall_back_if_incomplete(matches: Column) -> Column:
            is_complete = try_element_at(matches, lit(-1)) == end
            return when(
                is_complete | _is_within_max_depth(json_col), matches
            ).otherwise(deep_matches)

        return bind_once(shallow_matches, fall_back_if_incomplete)

    return bind_once(text, extract)


def normalize_for_parser(text: Column, suffix: str = "") -> Column:
    """Rewrite ``text`` as a comma-separated list of values that stay within the parser's limits.

    The list parses if and only if ``text`` is valid. The first value is ``text`` with very long
    keys and digit runs truncated, and very deeply nested values replaced by ``[]``. It is followed
    by ``suffix`` and then those nested values, level by level.
    """
    long_key_pattern = (
        rf'("{_STRING_CHAR}{{{_PARSED_NAME}}}+){_STRING_CHAR}++(")(?={_WHITESPACE}:)'
    )
    long_number_pattern = rf"([0-9]{{{_PARSED_DIGITS}}})[0-9]++"
    truncated = regexp_replace(
        text, f"{long_key_pattern}|({_STRING}?)|{long_number_pattern}", "$1$2$3$4"
    )

    outer_fragment = _fragment_struct_sql(
        "{depth}", "concat(left(piece.text, length(piece.text) - 1), '[]')"
    )
    inner_fragment = _fragment_struct_sql(
        "{depth} + 1", "concat(',', right(piece.text, 1))"
    )
    unsplit_fragment = _fragment_struct_sql(str(_PARSED_DEPTH), "piece.text")
    open_expr = f"IF({{depth}} < {_PARSED_DEPTH}, array({unsplit_fragment}), array({outer_fragment}, {inner_fragment}))"
    # Only the last chunk is empty.
    text_or_suffix = f"IF(piece.text = '', '{suffix}', piece.text)"
    close_fragment = _fragment_struct_sql(
        f"greatest({{depth}} + 1, {_PARSED_DEPTH})", text_or_suffix
    )
    return _apply_sql_expr(
        _transform_chunks_sql(open_expr, f"array({close_fragment})"), truncated
    )


def is_valid(value: Column) -> Column:
    """Check whether one element is valid JSON. Uses a streaming parser, so any size works."""
    # The streaming parser alone would accept control characters and single quotes.
    is_strict = value.rlike(
        rf"""\A(?:[^"']++|"(?:[ !#-\[\]-~]++|{_STRING_CHAR})*+")*+\z"""
    )
    array_text = concat(lit("["), normalize_for_parser(value), lit("]"))
    return is_strict & json_array_length(array_text).isNotNull()


def is_array_text(text: Column) -> Column:
    """Check whether the brackets and commas in ``text`` form a single JSON array."""
    array_pattern = rf"\A{_WHITESPACE}\[{_WHITESPACE}(?:{_VALUE}{_WHITESPACE}(?:,{_WHITESPACE}{_VALUE}{_WHITESPACE})*+)?\]{_WHITESPACE}\z"
    return text.rlike(array_pattern) | _mask_nested_brackets(text).rlike(array_pattern)


def split_array_elements(array_text: Column) -> Column:
    """Split a JSON array into the raw text of its elements."""
    return _extract_matches(
        array_text,
        rf"(?:\A{_WHITESPACE}\[|\G(?!\A),){_WHITESPACE}({_VALUE}){_WHITESPACE}",
    )


def _key_pattern(*keys: str) -> str:
    """Build a regex that matches any of ``keys`` (ASCII letters only), escaped or not."""
    escaped_patterns = (
        "".join(rf"(?:{c}|\\u(?i:{ord(c):04x}))" for c in key) for key in keys
    )
    return rf'"(?:{"|".join(keys)}|(?=[^"\\]*+\\)(?:{"|".join(escaped_patterns)}))"'


def _matches_key(member: Column, *keys: str) -> Column:
    """Check whether a member's key is in ``keys``. Only escaped keys need ``_key_pattern``."""
    raw_key = substring_index(member, '"', 2)
    is_literal_match = raw_key.isin(*(f'"{key}' for key in keys))
    return is_literal_match | (
        raw_key.contains("\\") & member.rlike(rf"\A{_key_pattern(*keys)}")
    )


def extract_member(text: Column, key: str) -> Column:
    """Return the raw value of the last member named ``key`` (ASCII letters), or null if absent."""
    member_pattern = rf"{_key_pattern(key)}{_WHITESPACE}:{_WHITESPACE}({_VALUE})|{_STRING}{_WHITESPACE}:{_WHITESPACE}{_VALUE}"

    def extract(json_col: Column) -> Column:
        extracted = regexp_extract(json_col, _object_pattern(member_pattern), 1)
        return bind_once(extracted, lambda value: when(value != "", value))

    return coalesce(
        extract(text),
        when(
            ~_is_within_max_depth(text),
            _unmask_brackets(extract(_mask_nested_brackets(text))),
        ),
    )


def extract_member_elements(text: Column, key: str) -> Column:
    """Split an array member of a valid object like ``split_array_elements``, in a single pass.

    Returns null unless ``key`` occurs exactly once and holds a non-empty array, and ``text`` is not
    too deeply nested.
    """
    other_member = rf"(?!{_key_pattern(key)}){_KEY_VALUE_PAIR}{_WHITESPACE}"
    prefix = rf"\A{_WHITESPACE}\{{{_WHITESPACE}(?:{other_member},{_WHITESPACE})*+{_key_pattern(key)}{_WHITESPACE}:{_WHITESPACE}\["
    suffix = (
        rf"\G(?!\A)\]{_WHITESPACE}(?:,{_WHITESPACE}{other_member})*+\}}{_WHITESPACE}\z"
    )
    pattern = rf"(?:{prefix}|\G(?!\A),){_WHITESPACE}({_VALUE}){_WHITESPACE}|{suffix}"

    def get_elements_if_complete(matches: Column) -> Column:
        # Only the match that reaches the end of the object has an empty capture group.
        is_complete = try_element_at(matches, lit(-1)) == ""
        return when(is_complete, F.slice(matches, 1, size(matches) - 1))

    return bind_once(
        regexp_extract_all(text, lit(pattern), 1), get_elements_if_complete
    )


def member_texts(text: Column) -> Column:
    """Split valid JSON into ``(name, text)`` member structs, in order. Non-objects have none."""

    def split_member(member: Column) -> Column:
        key = parse_json(regexp_extract(member, rf"\A{_STRING}", 0)).cast("string")
        value = regexp_extract(
            member, rf"\A{_STRING}{_WHITESPACE}:{_WHITESPACE}((?s:.*+))", 1
        )
        return struct(key.alias("name"), value.alias("text"))

    members = _extract_matches(
        coalesce(text, lit("")), rf"{_NEXT_MEMBER}({_KEY_VALUE_PAIR}){_WHITESPACE}"
    )
    return transform(members, split_member)


def extract_unknown_members(text: Column, schema: StructType) -> Column:
    """Return a JSON object with the members of a valid object that are not in ``schema``.

    Unknown members of a known nested object are kept under that object's key.
    """
    nested_schemas = {
        f.name: f.dataType for f in schema if isinstance(f.dataType, StructType)
    }
    leaf_pattern = rf"{_key_pattern(*(name for name in schema.names if name not in nested_schemas))}{_WHITESPACE}:{_WHITESPACE}{_VALUE}"
    pattern = rf"(?:\A{_WHITESPACE}\{{|\G(?!\A),?){_WHITESPACE}(?:{leaf_pattern}{_WHITESPACE},?{_WHITESPACE})*+({_KEY_VALUE_PAIR}|\}}){_WHITESPACE}"

    def serialize_object(members: Column) -> Column:
        parts = [
            (
                F.filter(members, lambda m: ~_matches_key(m, *nested_schemas))
                if nested_schemas
                else members
            )
        ]
        for name, nested_schema in nested_schemas.items():
            last_member = try_element_at(
                F.filter(members, lambda m: _matches_key(m, name)), lit(-1)
            )
            value = bind_once(last_member, lambda m: substr(m, instr(m, ":") + 1))
            nested_unknown = array(
                concat(lit(f'"{name}":'), extract_unknown_members(value, nested_schema))
            )
            parts.append(array_remove(nested_unknown, f'"{name}":{{}}'))
        return concat(lit("{"), concat_ws(",", *parts), lit("}"))

    return bind_once(
        array_remove(_extract_matches(text, pattern, end="}"), "}"), serialize_object
    )


def set_member(text: Column, path: Column, new_value: Column) -> Column:
    """Set ``path`` (an array of keys) in ``text`` to the JSON ``new_value``, preserving siblings.

    Any non-object along the path, including ``text`` itself, is first replaced with ``{}``.
    """

    def descend(parents: Column, key: Column) -> Column:
        matches = F.filter(
            element_at(parents, -1), lambda member: member["name"] == key
        )
        child = transform(array(try_element_at(matches, lit(-1))["text"]), member_texts)
        return concat(parents, child)

    def serialize_member(key: Column, value: Column) -> Column:
        return concat(to_json(key.cast("variant")), lit(":"), value)

    def rebuild_parent(child: Column, level: Column) -> Column:
        siblings = F.filter(
            level["members"], lambda member: member["name"] != level["step"]
        )
        members = transform(
            siblings, lambda member: serialize_member(member["name"], member["text"])
        )
        object_body = concat_ws(",", members, serialize_member(level["step"], child))
        return concat(lit("{"), object_body, lit("}"))

    parents = aggregate(
        F.slice(path, 1, size(path) - 1), array(member_texts(text)), descend
    )
    levels = zip_with(
        parents,
        path,
        lambda members, key: struct(members.alias("members"), key.alias("step")),
    )
    return aggregate(reverse(levels), new_value, rebuild_parent)


def set_members(text: Column, updates: Column) -> Column:
    """Apply an array of updates to ``text``, each with a dotted ``path`` and a JSON ``value``."""

    def apply_update(document: Column, update: Column) -> Column:
        return set_member(document, split(update["path"], r"\."), update["value"])

    return aggregate(updates, text, apply_update)
