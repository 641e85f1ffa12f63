"""Writers: round-trip CSV, partitioned and bucketed tables, versioned table rewrites and JDBC."""
