"""Reference SQL of the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file is DuckDB SQL over views named like the landed
tables.  A first line ``-- with: job, ...`` makes the results of other jobs
available under their names.  The test suite runs the SQL next to the Spark job
and compares results.
"""

from __future__ import annotations

from importlib import resources

USES = "-- with: "


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    folder = resources.files("marketpulse.plans") / "sql"
    texts = {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}

    def whole(job: str) -> str:
        first, _, body = texts[job].partition("\n")
        if not first.startswith(USES):
            return texts[job]
        parts = [f"{used} AS (\n{whole(used)}\n)" for used in first[len(USES):].split(", ")]
        return f"WITH {', '.join(parts)}\n{body}"

    return {job: whole(job) for job in texts}
