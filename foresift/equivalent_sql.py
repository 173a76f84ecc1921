"""Reference DuckDB SQL statements used to validate job results.

The statements live in the ``sql`` directory of each job package and refer to tables by name.
A ``$name`` placeholder expands to the statement of that name as a subquery.
"""

import re
from importlib.resources import files


def load_statements(*packages: str) -> dict[str, str]:
    """Return the packages' SQL statements by name, with all placeholders expanded."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in packages
        for file in (files(package) / "sql").iterdir()
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\$([a-z_]+)", lambda match: f"({expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in sorted(templates)}
