"""Source tables: declared schemas, strict loading and the Sources container."""

from salesmart.sources.catalog import SchemaMismatch, Sources, check_schema
from salesmart.sources.schemas import SCHEMAS, TABLE_NAMES

__all__ = ["SCHEMAS", "TABLE_NAMES", "SchemaMismatch", "Sources", "check_schema"]
