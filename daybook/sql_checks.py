"""Load reference SQL statements for cross-checking query results with DuckDB.

Each package stores its statements in its `sql` folder. They favour readability over scalability.
A statement can include another as a subquery with the `${statement_name}` placeholder.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_statement(name: str, *extra_folders: Path) -> str:
    """Load `<name>.sql` from the package or `extra_folders`, expanding includes recursively."""
    folders = [Path(__file__).parent, *extra_folders]
    files = [file for folder in folders for file in folder.rglob(f"{name}.sql")]
    if len(files) != 1:
        raise LookupError(f"expected one statement named {name}, found {len(files)}")
    sql = files[0].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_statement(match[1], *extra_folders)})", sql
    )
