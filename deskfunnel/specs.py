"""Reference SQL for validating query results with DuckDB.

Each statement lives in a `.sql` file next to the code it describes and reads the input tables by
name. The SQL is written for clarity and omits the scalability optimisations in the Spark code.
A `${name}` placeholder expands to the contents of `name.sql`.
"""

import re
from functools import cache
from pathlib import Path


def has_spec(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates, samples and models do not."""
    return name in _find_spec_files()


def spec_sql(name: str) -> str:
    """Return the DuckDB statement for a query, with all placeholders expanded."""
    template = _find_spec_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: spec_sql(match[1]), template)


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
