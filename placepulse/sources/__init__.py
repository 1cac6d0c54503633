"""Reading place tables and releases, decoding JSON text, writing results."""
