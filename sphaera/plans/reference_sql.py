"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``sql/<job>.sql`` file is an independent statement of a job's result
over the workload's tables registered as views under their own names. A file
may include another job's statement as a sub-query with ``{{name}}``. The
tests run these through DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@lru_cache(maxsize=None)
def load_sql(name: str) -> str:
    text = resources.files("sphaera.plans").joinpath("sql", f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + load_sql(m.group(1)) + ")", text).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("sphaera.plans").joinpath("sql").iterdir() if p.name.endswith(".sql"))
