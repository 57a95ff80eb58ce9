"""DuckDB SQL that states what each query returns, used to test the Spark jobs.

Each ``<name>.sql`` file beside this module is complete over the raw tables,
registered as views under their own names. Shared steps live in files whose
names start with an underscore and are inlined where ``@<step>`` appears.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_SHARED = ("labelled_feed", "card_features", "cleaned_feed")


def expand_steps(text: str) -> str:
    """Inline the shared steps named by ``@<step>`` tokens."""
    for step in _SHARED:
        token = f"@{step}"
        if token in text:
            text = text.replace(token, reference_sql(f"_{step}"))
    return text


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    """The complete DuckDB SQL of a query, shared steps inlined."""
    return expand_steps((SQL_DIR / f"{name}.sql").read_text())


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
