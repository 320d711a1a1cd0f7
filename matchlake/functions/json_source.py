"""Split valid JSON text into fragments without reserializing them.

Spark reserializes the JSON fragments it extracts: decimals round-trip through a double, and
nesting deeper than 1,000 levels fails. These expressions preserve every token verbatim. They are
slower, so they are meant only for the few inputs affected by those limitations.
"""

STRING = r'"(?:[^"\\]++|\\.)*+"'
SCALAR_PATTERN = r'[^\s"\[\]{},:]++'

# The suffix after the leading digits of a number that may not round-trip through a double: an
# exponent, or a fraction with at least eight digits before or after the decimal point.
_LOSSY_NUMBER_SUFFIX = r"(?:[eE][-+]?\d++|\.\d{8,}+|\.(?<=\d{8}\.)\d++)\s*+[,\]}]"
# Skipping from one run of digits to the next is much faster than searching at every character.
_LOSSY_NUMBER_PATTERN = rf"\A(?:(?>\D*)(?>\d+)(?!{_LOSSY_NUMBER_SUFFIX}))*+(?>\D*)\d"
_FLOAT_PATTERN = r"-?\d++[.eE][-+.\deE]++"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def has_lossy_number(json_text: str) -> str:
    """Build a predicate for JSON that may contain a number Spark would alter when reserializing."""
    return f"{json_text} RLIKE r'{_LOSSY_NUMBER_PATTERN}'"


def quote_floats(json_text: str) -> str:
    """Wrap each floating-point JSON literal in quotes to preserve its original representation."""
    non_float_pattern = rf'(?:{STRING}|[^"\d-]++|-?\d++(?![.eE]))*+'
    return rf"""regexp_replace({json_text}, r'\G({non_float_pattern})({_FLOAT_PATTERN})', '$1"$2"')"""


def unquote(token: str) -> str:
    """Decode a JSON string token."""
    return f"get_json_object('[' || {token} || ']', '$[0]')"


def split_container(container: str) -> str:
    """Split an array into elements, or an object into alternating keys and values, all minified."""
    tokens = rf"regexp_extract_all({container}, r'{STRING}|{SCALAR_PATTERN}|\S', 0)"
    depth = "so_far.depth + int(token IN ('[', '{')) - int(token IN (']', '}'))"
    is_delimiter = (
        "so_far.depth = 0 OR so_far.depth = 1 AND token IN (',', ':', ']', '}')"
    )
    split_positions = (
        f"if({is_delimiter}, array_append(so_far.cuts, so_far.place), so_far.cuts)"
    )
    initial_state = (
        "struct(1 AS place, 0 AS depth, cast(array() AS ARRAY<INT>) AS cuts)"
    )
    next_state = f"struct(so_far.place + 1 AS place, {depth} AS depth, {split_positions} AS cuts)"
    fragment = "array_join(slice(tokens, done.cuts[n] + 1, cut - done.cuts[n] - 1), '')"
    fragments = f"array_remove(transform(slice(done.cuts, 2, done.place), (cut, n) -> {fragment}), '')"
    split_expr = f"aggregate(tokens, {initial_state}, (so_far, token) -> {next_state}, done -> {fragments})"
    return let("tokens", tokens, split_expr)


def member_text(json_text: str, key: str) -> str:
    """Extract the raw JSON value for ``key`` from an object; null if it is null or missing."""
    predicate = f"(part, n) -> n % 2 = 1 AND {unquote('members[n - 1]')} = '{key}' AND part <> 'null'"
    return let(
        "members", split_container(json_text), f"get(filter(members, {predicate}), 0)"
    )
