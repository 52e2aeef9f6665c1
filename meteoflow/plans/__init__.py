"""End-to-end loads: land replies, load new keys, backfill dates, one scheduled run."""
