"""Analytics across validation runs, datasets and logs."""
