"""Column expressions shared by the operators."""

from tarmac.functions.keys import contains_ignore_case, is_blank, missing_keys, present

__all__ = ["contains_ignore_case", "is_blank", "missing_keys", "present"]
