"""A dimensional warehouse for marketplace data, built, audited and analysed on Spark."""

from martwright.model.warehouse import Warehouse, open_warehouse
from martwright.session import build_session
from martwright.sources.store import TableStore

__all__ = ["TableStore", "Warehouse", "build_session", "open_warehouse"]
