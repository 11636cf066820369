"""Reports on the charging network and how it changes over time."""
