"""Test documents for the corpus operators. All text is synthetic, in invented languages."""

import random
import re

from pyspark.sql.functions import create_map, lit

from tests.builders import frame

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en es or nt ea ti st ing ly wh".split(),
    "south": "os as ci ón que ra do ñe ll rr ue ie ga bo mi ta co ez ja".split(),
    "east": "ка ро ми ла ве ст но жи ть по ры щу".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "12345 !!!",
    "ÀÉ İß no break space \x00 \x1c 🦊",
    "漢字と仮名の文",
    "x" * 5000,
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row _key turn count size n result found word words term entry entries content carried key_0 "
    "unit first_row draw lane quota target copies shard slot score fingerprint text_hash gram "
    "grams item passage template place start length hashes serial subwords portion payload depth"
).split() + ["a.b", "with `space`", "input__text"]


def generate_text(num_words, seed, lang="north"):
    rng = random.Random(f"{seed}{lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def ascii_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def documents(spark, records):
    """Build a documents DataFrame from texts (assigned sequential IDs) or tuples (padded with nulls)."""
    rows = [
        row if isinstance(row, tuple) else (n, row) for n, row in enumerate(records)
    ]
    return frame(spark, DOCUMENTS_SCHEMA, rows)


def make_edge_case_records():
    """Build records with nulls in every column, unusual and very long texts, and duplicate rows and IDs."""
    languages = list(SYLLABLES)
    sources = ["a", "B", "é", None]
    records = [
        (
            n,
            generate_text(20 + 7 * n, n, languages[n % 3]),
            languages[n % 3],
            sources[n % 4],
        )
        for n in range(36)
    ]
    records += [
        (100 + n, text, None, sources[n % 4]) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    records += [
        records[5],
        records[5],
        (-7, *records[6][1:]),
        (8, generate_text(30, "twin"), "north", "a"),
    ]
    records += [
        (None, generate_text(25, "nameless"), "north", "a"),
        (None, None, None, None),
    ]
    return [*records, (2**62 + 1, generate_text(60_000, "long"), "north", "B")]


def with_conflicting_columns(df):
    """Add map columns, which Spark cannot compare, with names that may collide or need quoting."""
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, create_map(lit("kept"), lit(1)))
    )


def sort_records(records):
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )
