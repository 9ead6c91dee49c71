"""Incremental maintenance of the latest-sale table and the sales extract."""
