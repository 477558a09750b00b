"""Clinical feature tables and the jobs that read a folder of raw tables."""
