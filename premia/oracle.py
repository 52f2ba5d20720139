"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each job with an exactly stated result has a ``<job>.sql`` file beside its
code.  The statements read the input tables registered as views under their
own names; ``{features}`` stands for the feature-table statement.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("premia.operators", "premia.sources")


def _files() -> dict[str, str]:
    out = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out


def reference_sql() -> dict[str, str]:
    """``{job name: SQL}`` with the feature-table statement substituted."""
    files = _files()
    features = files["build_feature_table"]
    return {name: sql.replace("{features}", "\n" + features + "\n") for name, sql in files.items()}
