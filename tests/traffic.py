"""How much a query sends between tasks."""

import re


def get_shuffle_keys(rows):
    """The keys of each shuffle in the plan of some rows."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return [
        re.findall(r"(\w+)#", keys) for keys in re.findall(r"\bExchange (.*)", plan)
    ]
