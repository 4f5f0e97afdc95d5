"""DuckDB reference SQL kept beside the jobs it describes.

Each ``sql/<name>.sql`` file next to a module states in plain SQL what the job
of the same name returns, over tables registered as views under their own
names. Tests run it with DuckDB and compare. A file may include a shared
common table expression with a ``-- include: <fragment>`` line; fragments live
in ``sql/_<fragment>.sql`` of the same folder.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("shelfscope.plans", "shelfscope.operators", "shelfscope.streaming")


def _expand(folder, text: str) -> str:
    out = []
    for line in text.splitlines():
        if line.startswith("-- include: "):
            frag = line.split(":", 1)[1].strip()
            out.append(_expand(folder, folder.joinpath(f"_{frag}.sql").read_text()).rstrip())
        else:
            out.append(line)
    return "\n".join(out) + "\n"


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    found: dict[str, str] = {}
    for pkg in _PACKAGES:
        folder = resources.files(pkg).joinpath("sql")
        if not folder.is_dir():
            continue
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql") and not entry.name.startswith("_"):
                found[entry.name[:-4]] = _expand(folder, entry.read_text())
    return found
