"""Jobs that incrementally update stored tables from a stream or from batch deliveries.

Each job processes new data, stores the result under `out` and returns it. Rerunning with the same
`out`, on a schedule or after an interruption, resumes without data loss or duplication.

Arbitrarily late rows are accepted, so a watermark could never evict streaming state. History is
kept in Parquet tables instead, and each batch writes only its changes.
"""
