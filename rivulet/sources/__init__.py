"""Reading keyed logs and feeds, and decoding their payloads."""
