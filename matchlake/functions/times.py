"""ISO 8601 parsing and UTC date arithmetic, independent of the session time zone."""

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

# Spark's cast also accepts a bare year, padding and zone names, so validate the format first.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?"
_ZONE = r"Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00)"
_ISO = rf"\A{_DATE}([T ]{_TIME}({_ZONE})?)?\z"
_WHOLE_SECONDS_UTC = rf"\A{_DATE}T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"
_ZONE_SUFFIX = r"(Z|[+-]\d\d:\d\d)\z"


def parse_timestamp_ntz(text: str) -> str:
    """Parse an ISO string as TIMESTAMP_NTZ, dropping any offset; null if invalid."""
    return (
        f"CASE WHEN {text} RLIKE r'{_ISO}' "
        f"THEN try_cast(regexp_replace({text}, r'{_ZONE_SUFFIX}', '') AS TIMESTAMP_NTZ) END"
    )


def parse_timestamp(text: str) -> str:
    """Parse an ISO string as TIMESTAMP_LTZ, assuming UTC if it has no offset; null if invalid.

    The source's usual format is cast directly. Other formats are first normalized by filling in
    the missing components.
    """
    zone = f"coalesce(regexp_substr({text}, r'{_ZONE_SUFFIX}'), 'Z')"
    normalized = f"concat(string({parse_timestamp_ntz(text)}), {zone})"
    is_canonical = f"{text} RLIKE r'{_WHOLE_SECONDS_UTC}'"
    return f"try_cast(if({is_canonical}, {text}, {normalized}) AS TIMESTAMP_LTZ)"


def is_malformed(text: str) -> str:
    """Check whether ``text`` is an invalid ISO timestamp. False for null or empty input."""
    is_valid = (
        f"{text} RLIKE r'{_ISO}' AND try_cast(left({text}, 10) AS DATE) IS NOT NULL"
    )
    return f"coalesce({text} <> '' AND NOT ({is_valid}), false)"


def floor_units(micros: str, unit: int) -> str:
    """Convert microseconds to whole units, rounding toward negative infinity."""
    return f"((({micros}) - pmod({micros}, {unit})) div {unit})"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds elapsed from ``start`` to ``end``, after truncating both to seconds."""
    return f"(unix_seconds({end}) - unix_seconds({start}))"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({floor_units(f'unix_micros({timestamp})', DAY)}))"


def ntz_to_utc_timestamp(timestamp_ntz: str) -> str:
    """Convert a TIMESTAMP_NTZ to TIMESTAMP_LTZ, interpreting it as UTC."""
    return f"cast(concat(string({timestamp_ntz}), 'Z') AS TIMESTAMP_LTZ)"


def format_compact_utc(timestamp: str) -> str:
    """Format a timestamp in UTC with second precision, e.g. ``20260405T020007Z``."""
    utc_ntz = f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return f"concat(translate(string({utc_ntz}), ' -:', 'T'), 'Z')"


def parse_filename_timestamp(filename: str) -> str:
    """Parse the compact UTC timestamp in a filename; null if there is none."""
    compact_utc = rf"regexp_extract({filename}, r'(\d{{8}}T\d{{6}}Z)[^/]*\z')"
    replace_args = r"r'(....)(..)(..)T(..)(..)(..)Z', '$1-$2-$3T$4:$5:$6Z'"
    return f"try_cast(regexp_replace({compact_utc}, {replace_args}) AS TIMESTAMP_LTZ)"
