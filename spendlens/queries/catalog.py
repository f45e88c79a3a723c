"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from spendlens.queries import (
    budgets,
    checks,
    cleaning,
    insights,
    loading,
    profiling,
    publishing,
    recovery,
    streams,
    variance,
)

TOPICS = (
    loading,
    profiling,
    cleaning,
    checks,
    budgets,
    variance,
    publishing,
    recovery,
    streams,
    insights,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the topic modules by name, in definition order."""
    return {
        name: query
        for topic in TOPICS
        for name, query in _get_topic_queries(topic).items()
    }


def render_markdown() -> str:
    """Render a Markdown page listing every query and its docstring, grouped by topic."""
    lines = [
        "# Ready-made queries",
        "",
        "Run one with `python -m spendlens query NAME --data FOLDER`.",
    ]
    for topic in TOPICS:
        lines += ["", f"## `{topic.__name__}`", "", inspect.getdoc(topic), ""]
        lines += [
            f"- `{name}`: {inspect.getdoc(query)}"
            for name, query in _get_topic_queries(topic).items()
        ]
    return "\n".join(lines)


def _get_topic_queries(topic: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and member.__module__ == topic.__name__
        and not name.startswith("_")
    }
