"""File readers and writers. All paths are resolved through Hadoop, so any storage that Spark supports works."""
