"""Writers: reject logs, curated tables (create or merge), catalog, audit, file moves."""
