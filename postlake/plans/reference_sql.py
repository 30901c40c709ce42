"""DuckDB reference SQL for the named reports and jobs, one ``sql/<name>.sql`` file each.

Each file states, over the input tables registered as views under their own
names, exactly what the query of the same name returns. Queries whose result
is approximate or learned by design have no file. The tests run both and
compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(folder: Path = SQL_DIR) -> dict[str, str]:
    """Query name -> DuckDB SQL text, for every ``.sql`` file in ``folder``."""
    return {p.stem: p.read_text() for p in sorted(folder.glob("*.sql"))}
