"""Jobs that incrementally apply revisions to stored tables."""
