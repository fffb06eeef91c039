"""Helpers for expressions that are clearer, and much faster to build, as SQL strings."""

from collections.abc import Iterable


def text_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(texts: Iterable[str]) -> str:
    return f"array({', '.join(map(text_literal, texts))})"


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``.

    An intermediate column does not guarantee single evaluation: when the optimizer pushes a filter
    past it, the column's expression is inlined at every reference.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
