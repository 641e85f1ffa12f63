"""DataFrame -> DataFrame building blocks: filters, matching, numbering, winners, load modes,
profiling, quality checks and typing of exported text lines."""
