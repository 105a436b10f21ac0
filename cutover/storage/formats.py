"""Reader and writer options that round-trip strings losslessly in each file format."""

import uuid

# Quote fields according to RFC 4180 and preserve whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_options(file_format: str) -> dict[str, str]:
    """Return writer options. CSV writes null as an empty field and an empty string as ``""``."""
    options = {"csv": _CSV_OPTIONS, "json": {"ignoreNullFields": "false"}}.get(
        file_format, {}
    )
    return {**options, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def read_options(file_format: str) -> dict[str, str]:
    """Return reader options that match ``write_options`` and fail on malformed records."""
    if file_format != "csv":
        return {"mode": "FAILFAST"}
    # An unquoted empty field is always read as null. Setting nullValue to a sentinel that never
    # occurs in the data prevents quoted empty strings from also being read as null.
    return {
        **_CSV_OPTIONS,
        "mode": "FAILFAST",
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
    }
