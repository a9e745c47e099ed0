"""Data sources and sinks: topics, the lake and its catalog, exports and warehouses."""
