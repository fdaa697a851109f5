"""What the plans return, stated a second time in DuckDB's SQL. The tests compare the two.

Statements read the data folder's tables as views. ``{{name}}`` stands for another statement.
"""

import re
from importlib.resources import files


def get_plan_sql(name: str) -> str:
    """The SQL for the plan of that name, with the plan's default arguments."""
    text = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)}}", lambda match: f"(\n{get_plan_sql(match[1])})", text)
