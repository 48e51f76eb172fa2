"""Web archives (WARC 1.1): write pages as records, and read records back as complete captures."""
