"""Writers for search indexes, output topics, reject tables and raw archives."""
