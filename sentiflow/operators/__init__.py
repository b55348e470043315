"""DataFrame -> DataFrame operators: preparation, splits, features, models, reports."""
