"""Web archives (WARC 1.1) with a two-level capture index for random access to pages in large collections."""
