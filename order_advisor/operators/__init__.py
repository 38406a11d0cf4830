"""DataFrame-to-DataFrame steps of the job."""
