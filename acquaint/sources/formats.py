"""File formats for output tables."""

import uuid
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its write and read options."""

    name: str
    write_options: dict = field(default_factory=dict)
    read_options: dict = field(default_factory=dict)


PARQUET = FileFormat("parquet")

_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Quotes are doubled as in RFC 4180. Null is written as an empty field and the empty string as "".
LOSSLESS_CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Multiline CSV files aren't splittable across tasks, so keep them small.
        "maxRecordsPerFile": 1_000_000,
    },
    read_options={
        **_CSV_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        # Defaults to the NUL character, which would then be stripped from values with quotes.
        "charToEscapeQuoteEscaping": '"',
        # Spark reads this string as null, in addition to empty fields. The default would also turn
        # "" into null, so use a random sentinel that appears in no file.
        "nullValue": uuid.uuid4().hex,
    },
)
