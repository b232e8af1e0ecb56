"""DuckDB reference SQL that defines each named query's expected result independently of Spark.

Each statement is stored in ``sql/<query name>.sql`` next to the query's code. A file can declare
dependencies on its first line with ``-- uses: a, b``; these are prepended as CTEs.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

_USES_PREFIX = "-- uses:"


@dataclass(frozen=True)
class SqlChecks:
    """The contents of all SQL files, keyed by name."""

    texts: dict[str, str]

    @classmethod
    def load(cls, *extra_folders: Path) -> SqlChecks:
        """Load the library's SQL files, plus any under ``extra_folders``."""
        folders = [Path(__file__).parent, *extra_folders]
        files = [file for folder in folders for file in folder.rglob("sql/*.sql")]
        return cls({file.stem: file.read_text(encoding="utf-8") for file in files})

    def __contains__(self, name: str) -> bool:
        return name in self.texts

    def statement(self, name: str) -> str:
        """Build a self-contained SQL statement that queries a data folder's tables."""
        ctes = ",\n".join(
            f"{cte} AS (\n{self.texts[cte]})" for cte in self._parts(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _parts(self, name: str) -> list[str]:
        first_line = self.texts[name].partition("\n")[0]
        deps = (
            first_line.removeprefix(_USES_PREFIX).split(",")
            if first_line.startswith(_USES_PREFIX)
            else []
        )
        transitive_deps = [cte for dep in deps for cte in self._parts(dep.strip())]
        return list(dict.fromkeys([*transitive_deps, name]))
