"""Where rows come from and go to: named Parquet tables, raw result rows, the stores, CSV folders, JDBC."""
