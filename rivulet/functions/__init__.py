"""Column-level building blocks: JSON decoding and encoding, record
flattening, text and date parsing, cleaning and hash buckets.  All are
built-in Spark expressions, so they run inside whole-stage code generation and
serve batch and streaming frames alike."""
