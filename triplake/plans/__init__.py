"""Batch jobs that build and maintain the lake (raw to silver to gold), as full or monthly incremental loads."""
