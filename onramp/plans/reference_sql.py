"""Reference SQL, one file per query in ``sql/``, stating what the query returns.

Each file is plain SQL over the source tables registered as views under their
own names (it runs on DuckDB); the tests compare every query having such a
file with its result.  Parameters take their default values.  A file may use
another query's result as a subquery by writing ``@include(name)``.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"@include\((\w+)\)")


def _text(name: str) -> str:
    return resources.files("onramp.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql`` with every ``@include(other)`` replaced by
    ``(<text of other>)``."""
    return _INCLUDE.sub(lambda m: "(\n" + reference_sql(m.group(1)) + "\n)", _text(name))


def reference_names() -> list[str]:
    """Queries that have reference SQL (files starting with ``_`` are shared
    fragments, used only through ``@include``)."""
    folder = resources.files("onramp.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
