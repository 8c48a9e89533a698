"""Column-level building blocks: parsers, text expressions and default rule tables."""

from hirescope.functions import parsing, rules, text

__all__ = ["parsing", "rules", "text"]
