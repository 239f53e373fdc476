"""Reference SQL for the exact jobs, kept beside the jobs as ``<name>.sql``.

Each file states, in plain SQL over the tables registered under their own
names (``shop_events``, ``test_predictions``, ``gbt_trees``,
``logit_weights``, ``candidate_report``), what the job of the same name
returns. The test suite runs the files with DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have a reference SQL file."""
    root = resources.files(__package__)
    return sorted(p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
