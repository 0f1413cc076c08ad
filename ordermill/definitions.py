"""Reference SQL definitions of the queries, in DuckDB's dialect.

The files are in each package's ``sql`` folder. Spark never runs them: they document the expected
results and give the tests an independent implementation to compare against.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent

# Characters with Unicode's White_Space property. DuckDB's regex classes match only ASCII whitespace.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def load_sql_definition(name: str, *extra_search_dirs: Path) -> str:
    """Load ``<name>.sql`` and expand its placeholders.

    ``{{space}}`` expands to the whitespace characters, and ``{{other}}`` to ``other.sql`` as a subquery.
    """

    def expand_placeholder(placeholder: re.Match) -> str:
        if placeholder[1] == "space":
            return WHITE_SPACE
        return f"(\n{load_sql_definition(placeholder[1], *extra_search_dirs)})"

    files = [
        file
        for root in (_PACKAGE_DIR, *extra_search_dirs)
        for file in root.glob(f"*/sql/{name}.sql")
    ]
    if len(files) != 1:
        raise LookupError(f"Expected one {name}.sql, found {len(files)}")
    return re.sub(
        r"\{\{(\w+)\}\}", expand_placeholder, files[0].read_text(encoding="utf-8")
    )
