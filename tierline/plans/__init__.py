"""Dataset plans: the silver cleansing steps, the gold marts and the jobs around them."""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """SQL text (DuckDB dialect) that states what dataset ``name`` returns.

    The statements read the raw tables as views of the same names; tests run
    them in DuckDB and compare with the Spark plans.
    """
    text = resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
    # ``{{other}}`` stands for the statement of dataset ``other``, as a subquery.
    return re.sub(r"\{\{(\w+)\}\}", lambda m: "(" + reference_sql(m.group(1)) + ")", text)
