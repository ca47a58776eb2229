"""Raw table readers, validation of bar, tick and signal feeds, and idempotent table writers."""
