"""DataFrame-to-DataFrame operators: staging, marts, metrics, quality and incremental refresh."""
