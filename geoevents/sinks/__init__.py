"""Writers for Parquet tables, raw snapshots, JSON exports and the run ledger."""
