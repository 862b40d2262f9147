"""DataFrame operators: cleaning, loading, summaries, audits and analytics."""
