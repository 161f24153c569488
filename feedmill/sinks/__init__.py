"""Writers that publish their output atomically and are safe to retry after an interruption."""
