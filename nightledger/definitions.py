"""Load the DuckDB reference queries stored in each package's ``sql`` folder.

These queries define the expected results without regard to scale, and the tests compare the Spark
implementations against them. A line ``-- include NAME`` expands to the contents of ``NAME.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)$", re.MULTILINE)


def load_sql_definition(name: str) -> str:
    """Return the reference SQL for ``name``, with includes expanded."""
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL definition of {name!r}")
    return _INCLUDE_PATTERN.sub(
        lambda match: load_sql_definition(match[1]), path.read_text(encoding="utf-8")
    )
