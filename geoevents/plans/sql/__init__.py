"""What the queries return, stated in plain DuckDB SQL that shares no code or method with them.

Each file is named for the query that it states, or for a step that several have in common. A first
line `-- uses: a, b` makes the results of other files available under their names.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"\A-- uses: (.*)\n")


def load_statement(name: str) -> str:
    """A self-contained SELECT over the input tables, which must be views under their own names."""
    steps: dict[str, str] = {}

    def add(step: str) -> None:
        if step in steps:
            return
        text = files(__name__).joinpath(f"{step}.sql").read_text(encoding="utf-8")
        uses = _USES_PATTERN.match(text)
        for used in uses.group(1).split(", ") if uses else ():
            add(used)
        steps[step] = _USES_PATTERN.sub("", text)

    add(name)
    named = ",\n".join(
        f"{step} AS MATERIALIZED (\n{text})" for step, text in steps.items()
    )
    return f"WITH {named}\nSELECT * FROM {name}"
