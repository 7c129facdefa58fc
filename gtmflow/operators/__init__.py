"""DataFrame-to-DataFrame jobs: staging, dimensions, facts, marts, checks and change feeds."""
