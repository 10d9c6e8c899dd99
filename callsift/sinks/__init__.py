"""Where rows go: the partitioned fact table and ledger, CSV exports, JDBC tables."""
