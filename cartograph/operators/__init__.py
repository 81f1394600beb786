"""DataFrame-to-DataFrame operators: cleaning, reports, distributions, customers, clustering."""
