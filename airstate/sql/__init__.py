"""DuckDB SQL that states what some jobs return, for checking the Spark
plans against an independent engine over the same Parquet tables.

Each ``NAME.sql`` file computes the result of the job of the same name.
Placeholders ``${param}`` take job parameters as SQL literals, and
``${fragment:NAME}`` inlines the shared sub-query ``NAME.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

HERE = Path(__file__).resolve().parent

_FRAGMENT = re.compile(r"\$\{fragment:([a-z_]+)\}")


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))


def load(name: str, **params: str) -> str:
    """SQL text of ``name`` with fragments inlined and parameters filled."""
    text = (HERE / f"{name}.sql").read_text()
    while True:
        m = _FRAGMENT.search(text)
        if not m:
            break
        frag = (HERE / f"_{m.group(1)}.sql").read_text().strip().rstrip(";")
        text = text[: m.start()] + "(\n" + frag + "\n)" + text[m.end():]
    return Template(text).safe_substitute(params)
