"""Strict, type-aware JSON parsing built on Spark's VARIANT type and ``from_json``."""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from matchlake.functions.json_source import (
    has_lossy_number,
    let,
    member_text,
    split_container,
    quote_floats,
)

_NUMBER_TYPES = ("BIGINT", "DECIMAL", "DOUBLE")

# Matches the start of a string field that ``from_json`` re-serialized from an object, array or
# float. A number that overflows a double becomes "Infinity", including the quotes.
_RESERIALIZED_PATTERN = r'(?:[{\["]|-?\d++[.eE][-+\d])'

_NO_LIMIT_OPTIONS = ", ".join(
    f"'{option}', '{2**31 - 1}'"
    for option in ("maxNestingDepth", "maxNumLen", "maxStringLen")
)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    f"'columnNameOfCorruptRecord', '_misshapen', {_NO_LIMIT_OPTIONS})"
)


def _parse_with_sentinel(
    text: str, before: str, after: str, suffix: str, schema_ddl: str
) -> str:
    """Parse ``text`` in a JSON wrapper, followed by a sentinel field (``seal``) holding its hash.

    Spark's parsers stop after the first value and ignore trailing content. The sentinel only
    appears in the expected position if the text fits the wrapper exactly.
    """
    sentinel = f"""'"seal":', xxhash64({text})"""
    wrapped = f"concat('{before}', try_validate_utf8({text}), '{after}', {sentinel}, '{suffix}')"
    return f"from_json({wrapped}, '{schema_ddl}, _misshapen STRING', {_STRICT_JSON_OPTIONS})"


def is_valid_json(text: str) -> str:
    """Check that ``text`` is exactly one JSON value, of any type, in valid UTF-8. Never null."""
    is_valid = f"parsed._misshapen IS NULL AND parsed.seal <=> xxhash64({text})"
    # Only a single value is valid both as an object member and as the contents of an array.
    wrappers = ('{"value":', ",", "}"), ('{"value":[', "],", "}")
    checks = (
        let("parsed", _parse_with_sentinel(text, *wrapper, "seal BIGINT"), is_valid)
        for wrapper in wrappers
    )
    return f"({' AND '.join(checks)})"


def extract_array_objects(text: str, key: str) -> str:
    """Extract each element of the array under ``key`` as JSON text; non-objects become null.

    The result is empty if the array is null or missing. It is null if ``text`` is not exactly one
    JSON object, or if ``key`` holds something other than an array. Each element's JSON value is
    preserved, regardless of numeric precision or nesting depth.
    """
    schema_ddl = f"sealed ARRAY<STRUCT<{key}: ARRAY<STRING>, seal: STRING>>"
    is_valid = (
        "parsed._misshapen IS NULL AND get(parsed.sealed, 0) IS NOT NULL "
        f"AND get(parsed.sealed, 1).seal = string(xxhash64({text}))"
    )
    parsed = _parse_with_sentinel(text, '{"sealed":[', ",{", "}]}", schema_ddl)
    fast_path = let(
        "parsed", parsed, f"if({is_valid}, nvl(parsed.sealed[0].{key}, array()), NULL)"
    )
    # After parsing, a string that starts with a brace is indistinguishable from an object.
    needs_fallback = rf"""contains({text}, '"{{') OR contains({text}, r'"\u007')
                      OR {has_lossy_number(text)}"""
    array_json = f"coalesce({member_text(text, key)}, '[]')"
    items = let(
        "listed",
        array_json,
        f"if(startswith(listed, '['), {split_container('listed')}, NULL)",
    )
    fallback = rf"if({text} RLIKE r'\A\s*\{{' AND {is_valid_json(text)}, {items}, NULL)"
    extracted = f"coalesce(if({needs_fallback}, NULL, {fast_path}), {fallback})"
    return f"transform({extracted}, item -> if(startswith(item, '{{'), item, NULL))"


def member_json(text: str, key: str) -> str:
    """Losslessly extract the array or object under ``key`` of a valid object as JSON text."""
    parsed = (
        f"from_json({text}, '{key} STRING, _misshapen STRING', {_STRICT_JSON_OPTIONS})"
    )
    needs_fallback = f"parsed._misshapen IS NOT NULL OR {has_lossy_number(text)}"
    return let(
        "parsed",
        parsed,
        f"if({needs_fallback}, {member_text(text, key)}, parsed.{key})",
    )


def key_count(text: str) -> str:
    """Count the keys of a valid JSON object."""
    return f"coalesce(array_size(json_object_keys({text})), int(array_size({split_container(text)}) / 2))"


def variant_field(value: str, path: str) -> str:
    """Return the VARIANT at a dot-separated path, or SQL null if it is missing."""
    return f"try_variant_get({value}, '$.{path}')"


def is_object(value: str) -> str:
    """Check whether a VARIANT is a JSON object, without inspecting its fields."""
    return f"(try_cast({value} AS STRUCT<_unused: BOOLEAN>) IS NOT NULL)"


def exact_string(value: str) -> str:
    """Return a VARIANT's value if it is a JSON string, otherwise null."""
    return f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN string({value}) END"


def exact_integer(value: str) -> str:
    """Return a VARIANT's value if it is an unquoted 64-bit integer, otherwise null."""
    return f"CASE WHEN schema_of_variant({value}) = 'BIGINT' THEN bigint({value}) END"


def exact_number(value: str) -> str:
    """Return a VARIANT's value as a double if it is an unquoted number, otherwise null."""
    is_number = (
        f"substring_index(schema_of_variant({value}), '(', 1) IN {_NUMBER_TYPES}"
    )
    return f"CASE WHEN {is_number} THEN double({value}) END"


def coerce_integer(value: str) -> str:
    """Cast a VARIANT to BIGINT if it is a quoted or unquoted 64-bit integer; null otherwise."""
    return (
        f"coalesce({exact_integer(value)}, {_digits(exact_string(value), LongType())})"
    )


def _digits(text: str, kind: DataType) -> str:
    cast = f"try_cast({text} AS {kind.simpleString()})"
    return rf"CASE WHEN {text} RLIKE r'\A-?\d+\z' THEN {cast} END"


def to_source_json(value: str, kind: DataType, keys: Mapping[str, str]) -> str:
    """Serialize a struct or array to JSON using the source's key names."""
    renamed = f"cast({value} AS {_to_json_schema(kind, keys).simpleString()})"
    return f"to_json({renamed}, map('ignoreNullFields', 'false'))"


def _to_json_schema(
    kind: DataType, keys: Mapping[str, str], leaf: DataType | None = None
) -> DataType:
    """Rename a type's fields to their JSON keys and replace leaf types with ``leaf``, if given."""
    if isinstance(kind, StructType):
        return StructType(
            [
                StructField(
                    keys.get(f.name, f.name), _to_json_schema(f.dataType, keys, leaf)
                )
                for f in kind
            ]
        )
    if isinstance(kind, ArrayType):
        return ArrayType(_to_json_schema(kind.elementType, keys, leaf))
    return leaf or kind


class TypedReader:
    """Parses JSON objects against a schema and flags type mismatches.

    Quoted integers are coerced to integers, and numbers or booleans in string fields to strings.
    Any other value of the wrong type becomes null. ``from_json`` alone does neither, so objects
    that may contain such values are re-parsed leaf by leaf. The rest use its result directly.

    Args:
        schema: The fields to read: structs, arrays of structs without nested arrays, integers
            and strings.
        keys: Mapping from field name to JSON key, for fields where the two differ.
    """

    def __init__(self, schema: StructType, keys: Mapping[str, str]):
        self._schema = schema
        self._keys = keys

    def read_all(self, texts: str, wanted: str = "true") -> str:
        """Parse an array of JSON strings into an array of structs.

        Each struct holds ``pos``, ``raw_json``, ``mistyped`` and the schema's fields. A ``text``
        that fails the ``wanted`` predicate is not parsed, and its schema fields are null.
        """
        parsed = f"if({wanted}, {self._parse('text')}, NULL)"
        values = (
            f"cast(parsed.{self._key(field)} AS {field.dataType.simpleString()})"
            for field in self._schema
        )
        fast_path = self._element("false", values)
        element = (
            f"if({self._is_doubtful('parsed')}, {self._read_by_leaf()}, {fast_path})"
        )
        return f"transform({texts}, (text, pos) -> {let('parsed', parsed, element)})"

    def _parse(self, text: str, leaf: DataType | None = None) -> str:
        schema = _to_json_schema(self._schema, self._keys, leaf).add(
            "_misshapen", StringType()
        )
        return f"from_json({text}, '{schema.simpleString()}', {_STRICT_JSON_OPTIONS})"

    def _element(self, mistyped: str, values: Iterable[str]) -> str:
        fields = ", ".join(
            f"{value} AS {name}" for value, name in zip(values, self._schema.names)
        )
        return f"struct(pos AS pos, text AS raw_json, {mistyped} AS mistyped, {fields})"

    def _is_doubtful(self, parsed: str) -> str:
        """Check whether a parsed object's source types may differ from the schema."""
        conditions = [f"{parsed}._misshapen IS NOT NULL"]
        string_fields = ["''"]
        for value, kind in self._members(parsed, self._schema):
            if isinstance(kind, ArrayType):
                conditions.append(f"exists({value}, item -> item IS NULL)")
            elif isinstance(kind, StringType):
                string_fields.append(value)
        conditions.append(
            rf"concat_ws('\n', {', '.join(string_fields)}) RLIKE r'\n{_RESERIALIZED_PATTERN}'"
        )
        return " OR ".join(conditions)

    def _members(self, value: str, kind: DataType) -> Iterator[tuple[str, DataType]]:
        """Yield the expression and declared type of a parsed value and all its nested fields."""
        yield value, kind
        inner_type = kind.elementType if isinstance(kind, ArrayType) else kind
        if isinstance(inner_type, StructType):
            for field in inner_type:
                yield from self._members(f"{value}.{self._key(field)}", field.dataType)

    def _read_by_leaf(self) -> str:
        """Build the struct for ``text`` by parsing each leaf as a string, then converting it."""
        lossless_json = f"if({has_lossy_number('text')}, {quote_floats('text')}, text)"
        failure_checks = self._lost_values("leaves", "converted", self._schema)
        mistyped = " OR ".join(["leaves._misshapen IS NOT NULL", *failure_checks])
        values = (f"converted.{name}" for name in self._schema.names)
        element = self._element(f"coalesce({mistyped}, false)", values)
        converted = let(
            "converted", self._convert("leaves", "'$'", self._schema), element
        )
        return let("leaves", self._parse(lossless_json, leaf=StringType()), converted)

    def _key(self, field: StructField) -> str:
        return self._keys.get(field.name, field.name)

    def _convert(self, leaf: str, path: str, kind: DataType) -> str:
        if isinstance(kind, StructType):
            parts = []
            for field in kind:
                key = self._key(field)
                value = self._convert(
                    f"{leaf}.{key}", f"{path} || '.{key}'", field.dataType
                )
                parts.append(f"{value} AS {field.name}")
            return f"CASE WHEN {leaf} IS NOT NULL THEN struct({', '.join(parts)}) END"
        if isinstance(kind, ArrayType):
            item = self._convert("item", f"{path} || '[' || i || ']'", kind.elementType)
            has_no_nulls = f"forall({leaf}, item -> item IS NOT NULL)"
            return f"CASE WHEN {has_no_nulls} THEN transform({leaf}, (item, i) -> {item}) END"
        if isinstance(kind, StringType):
            # A serialized object or array starts with a bracket, but so can a genuine string.
            starts_with_bracket = f"startswith({leaf}, '{{') OR startswith({leaf}, '[')"
            source_type = (
                f"schema_of_variant(try_variant_get(try_parse_json(text), {path}))"
            )
            return f"if({starts_with_bracket}, if({source_type} = 'STRING', {leaf}, NULL), {leaf})"
        return _digits(leaf, kind)

    def _lost_values(self, leaf: str, value: str, kind: DataType) -> Iterator[str]:
        """Yield predicates that detect non-null source values that were converted to null."""
        if isinstance(kind, StructType):
            for field in kind:
                children = f"{leaf}.{self._key(field)}", f"{value}.{field.name}"
                yield from self._lost_values(*children, field.dataType)
            return
        yield f"({value} IS NULL AND {leaf} IS NOT NULL)"
        if isinstance(kind, ArrayType):
            failed = " OR ".join(self._lost_values("sent", "kept", kind.elementType))
            yield f"array_contains(zip_with({leaf}, {value}, (sent, kept) -> {failed}), true)"
