"""DataFrame-in, DataFrame-out operators: ranking, splits, filters, previews, statistics."""
