"""Jobs that apply incremental batches of health records to stored tables."""
