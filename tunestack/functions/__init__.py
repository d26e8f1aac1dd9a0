"""Column expressions: parsing, time conversion, calendar parts, keys, widths."""

from tunestack.functions.columns import *
