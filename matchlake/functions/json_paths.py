"""Extract the path and type of every value in a JSON object, at any nesting depth."""

from matchlake.functions.json_source import SCALAR_PATTERN, STRING, let, unquote
from matchlake.functions.json_values import is_object

# Objects up to this depth are traversed as VARIANT; others fall back to slower text tokenization.
_TYPICAL_DEPTH = 4
_PATHS_SCHEMA = "ARRAY<STRUCT<path: STRING, json_type: STRING>>"
_LEVELS_SCHEMA = "ARRAY<ARRAY<STRUCT<path: STRING, value: VARIANT>>>"
# Maps the first two letters of a Spark type name to the JSON type name.
_JSON_TYPE_EXPR = "decode(kind, 'AR', 'ARRAY', 'ST', 'STRING', 'BO', 'BOOLEAN', 'VO', 'NULL', 'NUMBER')"


def extract_typed_paths(json_text: str) -> str:
    """Extract an array of (``path``, ``json_type``) from a valid JSON object, excluding the root.

    Paths join keys with dots and mark array elements with ``[]``, as in ``referees[].id``.
    """
    flat_pattern = rf'[^"\[\]{{}}]++|{STRING}'
    nested_pattern = f"(?:{flat_pattern})*+"
    for _ in range(_TYPICAL_DEPTH):
        nested_pattern = rf"(?:{flat_pattern}|[\[{{]{nested_pattern}[\]}}])*+"
    variant = rf"if({json_text} RLIKE r'\A{nested_pattern}\z', try_parse_json({json_text}), NULL)"
    return f"coalesce({_extract_paths_by_level(variant)}, {_extract_paths_by_token(json_text)})"


def _extract_paths_by_level(variant: str) -> str:
    def extract_members(value: str, prefix: str) -> str:
        entries = f"map_entries(cast({value} AS MAP<STRING, VARIANT>))"
        return f"transform({entries}, entry -> struct({prefix} entry.key AS path, entry.value))"

    elements = "try_cast(node.value AS ARRAY<VARIANT>)"
    array_children = f"transform({elements}, item -> struct(node.path || '[]' AS path, item AS value))"
    object_children = extract_members("node.value", "node.path || '.' ||")
    children = f"coalesce(if({is_object('node.value')}, {object_children}, {array_children}), array())"
    next_levels = (
        f"array_append(levels, flatten(transform(levels[depth], node -> {children})))"
    )
    initial_levels = f"cast(array({extract_members(variant, '')}) AS {_LEVELS_SCHEMA})"
    levels = f"aggregate(sequence(0, {_TYPICAL_DEPTH - 2}), {initial_levels}, (levels, depth) -> {next_levels})"
    json_type = f"""CASE WHEN {is_object("node.value")} THEN 'OBJECT'
                    ELSE {let("kind", "left(schema_of_variant(node.value), 2)", _JSON_TYPE_EXPR)} END"""
    return f"transform(flatten({levels}), node -> struct(node.path, {json_type} AS json_type))"


def _extract_paths_by_token(json_text: str) -> str:
    """Scan JSON tokens, tracking the next value's path and a stack of open container paths."""
    tokens = rf"regexp_extract_all({json_text}, r'{STRING}(?:\s*+:)?|{SCALAR_PATTERN}|[\[\]{{}}]', 0)"
    json_type = """CASE left(token, 1) WHEN '{' THEN 'OBJECT' WHEN '[' THEN 'ARRAY' WHEN 'n' THEN 'NULL'
                   WHEN '"' THEN 'STRING' WHEN 't' THEN 'BOOLEAN' WHEN 'f' THEN 'BOOLEAN'
                   ELSE 'NUMBER' END"""
    key = unquote("btrim(token, ':')")
    parent = "element_at(walk.parents, -1)"
    is_key = "endswith(token, ':')"
    is_closing = "token IN (']', '}')"
    next_state = f"""struct(
        CASE WHEN {is_key} THEN concat_ws('.', {parent}, {key}) WHEN {is_closing} THEN {parent}
             WHEN token = '[' THEN walk.path || '[]' ELSE walk.path END AS path,
        CASE WHEN token IN ('[', '{{') THEN array_append(walk.parents, walk.path)
             WHEN {is_closing} THEN slice(walk.parents, 1, size(walk.parents) - 1)
             ELSE walk.parents END AS parents,
        if({is_key} OR {is_closing} OR walk.path IS NULL, walk.found,
           array_append(walk.found, struct(walk.path, {json_type} AS json_type))) AS found)"""
    state_schema = (
        f"STRUCT<path: STRING, parents: ARRAY<STRING>, found: {_PATHS_SCHEMA}>"
    )
    initial_state = f"cast(struct(NULL, array(), array()) AS {state_schema})"
    return f"aggregate({tokens}, {initial_state}, (walk, token) -> {next_state}).found"
