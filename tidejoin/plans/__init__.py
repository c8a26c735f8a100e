"""Ready-made queries over the order and tier tables; each takes (spark, data folder)."""
