"""DataFrame transformations for features, matchups, ratings and reports."""
