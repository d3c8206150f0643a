"""Where rows come from: Parquet folders, relational databases and CSV worksheet exports."""
