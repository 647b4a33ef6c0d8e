"""Jobs that write data. Each publishes atomically and is safe to rerun after an interruption."""
