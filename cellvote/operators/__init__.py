"""DataFrame-to-DataFrame operators: cleaning, ordering, splits, scaling, neighbours, metrics."""
