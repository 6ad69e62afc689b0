"""Incremental updates to stored tables from the order and customer change data capture (CDC) feeds."""
