"""Column-level functions: decoding payloads and deriving scalar values."""
