"""Data sources and sinks: sheets, workbooks, warehouses and databases."""
