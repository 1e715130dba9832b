"""DataFrame-to-DataFrame building blocks of the recommendation jobs."""
