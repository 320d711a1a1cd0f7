"""Test timestamp and JSON parsing against pure Python reference implementations.

The test documents are synthetic and deliberately corrupted.
"""

import copy
import itertools
import json
import random
import re
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    IntegralType,
    StringType,
    StructType,
)

from matchlake import schemas
from matchlake.functions import json_values, times
from matchlake.functions.documents import DEFAULT_COMPETITION, Competition
from matchlake.functions.json_values import is_valid_json
from matchlake.plans.silver import build_silver_rules
from matchlake.plans.snapshots import (
    get_accepted_documents,
    explode_documents,
    parse_snapshots,
    validate_snapshots,
)
from matchlake.quality.profiles import schema_drift
from tests.builders import (
    frame,
    make_match,
    collect_sorted_rows,
    snapshots,
    make_team,
    utc,
)

ISO_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:[0-5]\d)?)?",
    re.ASCII,
)


def reference_parse_timestamp(text):
    """Parse text into (timezone-aware, naive) datetimes, or (None, None) if it is invalid."""
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None, None
    aware = parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
    if (
        not ISO_TIMESTAMP_PATTERN.fullmatch(text)
        or abs(aware.utcoffset().total_seconds()) > 18 * 3600
    ):
        return None, None
    return aware, parsed.replace(tzinfo=None)


def test_timestamp_parsing_matches_reference(spark):
    dates = (
        "2026-03-08 2024-02-29 2025-02-29 1500-01-01 0000-01-01 2025 2025-1-1".split()
    )
    time_parts = ("", "T02:30", " 23:59:59", "T00:00:00.5")
    time_parts += ("T01:02:03.1234567", "T23:59:60", "t10:00", "T10")
    zones = ("", "Z", "z", "+02:00", "-18:00", "+18:01", "+01:60", "+0200", " ", "\n")
    texts = ["".join(parts) for parts in itertools.product(dates, time_parts, zones)]
    parsed_df = frame(spark, "t STRING", zip(texts)).selectExpr(
        "t",
        f"{times.parse_timestamp('t')} AS instant",
        f"{times.parse_timestamp_ntz('t')} AS clock",
        f"{times.is_malformed('t')} AS malformed",
    )
    assert collect_sorted_rows(parsed_df) == [
        (t, *reference_parse_timestamp(t), reference_parse_timestamp(t)[0] is None)
        for t in sorted(texts)
    ]


def test_utc_calendar_functions_round_down_before_1970(spark):
    timestamps = [
        (utc(1969, 12, 31, 23, 59, 59, 500),),
        (utc(2026, 3, 8, 2, 30, 7, 999_999),),
    ]
    formatted_df = frame(spark, "t TIMESTAMP", timestamps).selectExpr(
        f"string({times.utc_date('t')}) AS day",
        f"{times.format_compact_utc('t')} AS stamp",
    )
    assert collect_sorted_rows(
        formatted_df.selectExpr(
            "*", f"{times.parse_filename_timestamp('stamp')} AS again"
        )
    ) == [
        ("1969-12-31", "19691231T235959Z", utc(1969, 12, 31, 23, 59, 59)),
        ("2026-03-08", "20260308T023007Z", utc(2026, 3, 8, 2, 30, 7)),
    ]


def test_is_valid_json_requires_exactly_one_value(spark):
    valid = [
        "null",
        " 1 ",
        '"a"',
        "[]",
        '{"a": [1, {"b": null}]}\n',
        '"\\ud83e\\udd8a"',
    ]
    invalid = [
        "",
        " ",
        "1 2",
        "1,2",
        "{} x",
        "{}]",
        "1],[2",
        "{'a': 1}",
        "NaN",
        "[1,]",
        "01",
        '"a',
    ]
    payloads = [text.encode() for text in valid + invalid] + [
        b'"\xff"',
        b"\xef\xbb\xbf{}",
        None,
    ]
    valid_df = frame(spark, "b BINARY", zip(payloads)).filter(
        is_valid_json("string(b)")
    )
    assert collect_sorted_rows(valid_df.selectExpr("string(b)")) == sorted(zip(valid))


def test_parse_snapshots_extracts_only_objects_from_readable_payloads(spark):
    expected_texts = {
        '{"seal": [], "_misshapen": 1, "matches": [{}, null, 1, "", [{}]]}': [
            "{}",
            *[None] * 4,
        ],
        '{"matches": ["{}", {"a": "{"}]}': [None, '{"a":"{"}'],
        '{"matches": ["\\u007B}", {}]}': [None, "{}"],
        ' {"Matches": 1}\n': [],
    }
    unreadable = [
        '""',
        "1",
        "[{}]",
        '{"matches": ""}',
        '{"matches": {}}',
        "{},{}",
        '{"a": "\\x"}',
    ]
    payloads = dict(enumerate([*expected_texts, *unreadable], start=1))
    parsed_df = parse_snapshots(snapshots(spark, payloads))
    assert dict(
        collect_sorted_rows(parsed_df, "payload", "texts")
    ) == expected_texts | dict.fromkeys(unreadable)


@pytest.mark.parametrize("number", ["1.5", "1e5"])
def test_fuzzed_payload_parsing_matches_json_loads(spark, number):
    rng = random.Random(5)
    template = '{"a": [1.5, {"b": "x\\n"}], "matches": [{"id": -1, "c": [true]}, "{", null], "d": {}}'
    expected = {}
    for _ in range(20_000):
        chars = list(template.replace("1.5", number))
        for _ in range(rng.randrange(1, 4)):
            offset = rng.randrange(len(chars) + 1)
            inserted = rng.choices("{}[]\",:0e\\ \t'", k=rng.randrange(2))
            chars[offset : offset + rng.randrange(3)] = inserted
        payload = "".join(chars)
        try:
            value = json.loads(payload)
        except ValueError:
            expected[payload] = False, None
            continue
        matches = value.get("matches", []) if isinstance(value, dict) else None
        object_flags = (
            [isinstance(item, dict) for item in matches]
            if isinstance(matches, list)
            else None
        )
        expected[payload] = True, object_flags
    parsed_df = parse_snapshots(
        frame(spark, "payload STRING", zip(expected))
    ).selectExpr(
        "payload",
        f"{is_valid_json('payload')} AS valid",
        "transform(texts, t -> t IS NOT NULL) AS objects",
    )
    assert [
        row for row in collect_sorted_rows(parsed_df) if row[1:] != expected[row[0]]
    ] == []


def reference_parse_value(value, data_type):
    """Convert a JSON value to a Spark data type and return (value, has_type_mismatch).

    The flag includes mismatches in nested values.
    """
    if value is None:
        return None, False
    if isinstance(data_type, StructType) and isinstance(value, dict):
        parsed = {
            f.name: reference_parse_value(
                value.get(schemas.JSON_KEYS.get(f.name, f.name)), f.dataType
            )
            for f in data_type
        }
        return {name: v for name, (v, _) in parsed.items()}, any(
            mistyped for _, mistyped in parsed.values()
        )
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        if all(isinstance(item, dict) for item in value):
            parsed = [
                reference_parse_value(item, data_type.elementType) for item in value
            ]
            return [v for v, _ in parsed], any(mistyped for _, mistyped in parsed)
    if isinstance(data_type, StringType) and not isinstance(value, (dict, list)):
        return value if isinstance(value, str) else json.dumps(value), False
    if isinstance(data_type, IntegralType) and re.fullmatch(r"-?[0-9]+", str(value)):
        bound = 2 ** (31 if isinstance(data_type, IntegerType) else 63)
        if -bound <= int(value) < bound:
            return int(value), False
    return None, True


def iter_json_paths(value, path=()):
    """Yield the path of every nested value in a JSON value."""
    if not isinstance(value, (dict, list)):
        return
    keys = value if isinstance(value, dict) else range(len(value))
    for key in keys:
        yield (*path, key)
        yield from iter_json_paths(value[key], (*path, key))


def with_value(document, path, value):
    updated = parent = copy.deepcopy(document)
    for key in path[:-1]:
        parent = parent[key]
    parent[path[-1]] = value
    return updated


@pytest.mark.parametrize("referees_first", [True, False])
def test_field_parsing_matches_reference_for_every_json_type(spark, referees_first):
    document = make_match(
        7, matchday=3, referees=[{"id": 1, "name": "Ash"}, {"id": 2, "name": "Bay"}]
    )
    if referees_first:
        document = dict(reversed(document.items()))
    scalars = [
        None,
        5,
        -5,
        "5",
        " 5",
        "5.0",
        2.0,
        2.5,
        True,
        "",
        "x",
        2**31,
        2**63,
        "{}",
        "[1]",
    ]
    containers = [
        {},
        [],
        {"id": 9},
        [{"id": 9}],
        [1, {"id": 9}],
        [[{"id": 9}]],
        [None],
        ["id", 9],
    ]
    documents = [
        with_value(document, path, value)
        for path in iter_json_paths(document)
        for value in scalars + containers
    ]
    parsed_rows = (
        explode_documents(snapshots(spark, {1: documents}))
        .orderBy("pos")
        .toArrow()
        .to_pylist()
    )
    assert len(parsed_rows) == len(documents)
    for source, row in zip(documents, parsed_rows):
        fields, mistyped = reference_parse_value(source, schemas.MATCH_FIELDS)
        assert json.loads(row["raw_json"]) == source
        assert ({name: row[name] for name in fields}, row["mistyped"]) == (
            fields,
            mistyped,
        ), source


def test_well_typed_and_untracked_documents_skip_per_field_conversion(
    spark, monkeypatch
):
    def fail_on_conversion(text, kind):
        return f"cast(raise_error('converted leaf by leaf') AS {kind.simpleString()})"

    monkeypatch.setattr(json_values, "_digits", fail_on_conversion)
    well_typed = make_match(
        7, make_team(1, name="1. FC Alder"), referees=[{"id": 3}], odds={"draw": 3.25}
    )
    untracked = make_match(8, competition={"id": 5, "code": "XY"}, matchday="two")
    validated_df = validate_snapshots(
        snapshots(spark, {1: [untracked, well_typed]}), build_silver_rules()
    )
    assert collect_sorted_rows(
        get_accepted_documents(validated_df), "pos", "match_id", "home_team.name"
    ) == [(1, 7, "1. FC Alder")]


def test_numbers_in_string_fields_preserve_formatting(spark):
    numbers = [
        "1e5",
        "-1E+2",
        "1e400",
        "-1e400",
        "1e-400",
        "0.12345678901234567890",
        "12",
    ]
    templates = '{"stage": %s}', '{"referees": [{"name": %s}]}'
    texts = [template % number for template in templates for number in numbers]
    documents_df = explode_documents(
        snapshots(spark, {1: f'{{"matches": [{", ".join(texts)}]}}'})
    )
    actual_df = documents_df.selectExpr(
        "pos", "coalesce(stage, get(referees, 0).name) AS text"
    )
    assert collect_sorted_rows(actual_df) == list(enumerate(numbers * 2))


@pytest.mark.parametrize(
    "competition, sent, kept",
    [
        (DEFAULT_COMPETITION, r'{"code": "\u0050L"}', 2),
        (DEFAULT_COMPETITION, r'{"id": "20\u0032\u0031"}', 2),
        (DEFAULT_COMPETITION, '{"id": "02021", "code": null}', 2),
        (DEFAULT_COMPETITION, '{"id": 20210, "name": "PL"}', 0),
        (DEFAULT_COMPETITION, "null", 0),
        (Competition("A/B", -5), r'{"code": "A\/B"}', 2),
        (Competition("AB", -5), '{"id": "-05"}', 2),
        (None, "null", 2),
    ],
)
def test_competition_filter_matches_equivalent_json_representations(
    spark, competition, sent, kept
):
    # The exponent forces the parser to preserve every token verbatim, including escapes.
    texts = [
        f'{{"id": {match_id}, "competition": {sent}, "odds": 1e1}}'
        for match_id in (7, 7, "null")
    ]
    payloads = {
        "a": f'{{"matches": [{", ".join(texts)}, {{}}, null]}}',
        "b": "",
        "c": None,
    }
    snapshots_df = frame(spark, "object_name STRING, payload STRING", payloads.items())
    validated_df = validate_snapshots(snapshots_df, build_silver_rules(competition))
    assert collect_sorted_rows(
        validated_df, "outcome", "elements", "kept", "violations"
    ) == [
        ("REJECTED", 5, kept, kept + 1),
        ("SKIPPED", 0, 0, 0),
        ("SKIPPED", 0, 0, 0),
    ]


def test_schema_drift_counts_paths_and_types_at_any_depth(spark):
    rng = random.Random(8)
    json_types = {
        dict: "OBJECT",
        list: "ARRAY",
        str: "STRING",
        bool: "BOOLEAN",
        type(None): "NULL",
    }
    keys = ["a", "A", "", "x.y", 'q":', "é\n", "_unused"]

    def generate_value(depth):
        if depth == 0:
            return rng.choice(
                [None, True, False, 1, -2.5, "huge", "", '{"a": [', "\\", {}, []]
            )
        children = [generate_value(rng.randrange(depth)) for _ in range(3)]
        return (
            children
            if rng.randrange(3) == 0
            else dict(zip(rng.sample(keys, 3), children))
        )

    texts = [
        json.dumps({rng.choice(keys): generate_value(n % 8)}, indent=1)
        for n in range(300)
    ]
    texts = [text.replace('"huge"', "1e400") for text in texts]
    texts.append('{"deep":' + "[" * 1100 + "]" * 1100 + "}")
    expected = Counter()
    stack = [item for text in texts for item in json.loads(text).items()]
    while stack:
        path, value = stack.pop()
        expected[path, json_types.get(type(value), "NUMBER")] += 1
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", item) for key, item in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", item) for item in value]
    snapshot_rows = [
        (str(n), f'{{"matches": [{text}]}}') for n, text in enumerate(texts)
    ]
    drift_df = schema_drift(
        frame(spark, "object_name STRING, payload STRING", snapshot_rows)
    )
    assert {row[:2]: row[2] for row in collect_sorted_rows(drift_df)} == expected
