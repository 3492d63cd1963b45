"""Reading the site's tables with declared schemas and writing job outputs."""

from siteworks.sources.schemas import SCHEMAS, PRIMARY_KEYS
from siteworks.sources.tables import read_table, Tables

__all__ = ["SCHEMAS", "PRIMARY_KEYS", "read_table", "Tables"]
