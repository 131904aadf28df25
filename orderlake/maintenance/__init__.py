"""Table maintenance jobs: merges, change tracking, repair, compaction and erasure."""
