"""Change log decoding, compaction and auditing."""
