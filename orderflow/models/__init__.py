"""Statistical models fitted to order and run history."""
