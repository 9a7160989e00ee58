"""Change logs applied as Structured Streaming jobs, and streaming request counts."""
