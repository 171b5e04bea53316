"""Reference SQL for queries whose result plain SQL can state, one file per query.

Each file reads the input tables as views under their own names (``booking_feed``,
``stage_files``, ...), so any SQL engine over the same Parquet tables can check the
Spark jobs. The tests compare every query that has a file here with it.
"""

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
