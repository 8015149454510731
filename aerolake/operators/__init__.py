"""DataFrame-to-DataFrame operators: reshaping, audits and statistics."""
