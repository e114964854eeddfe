"""Column expressions used to derive dimension attributes and keys."""

from dimforge.functions.dates import date_key, date_key_text, date_parts
from dimforge.functions.names import full_name

__all__ = ["date_key", "date_key_text", "date_parts", "full_name"]
