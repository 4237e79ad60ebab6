"""DataFrame-to-DataFrame operators of the analytics: cleaning, features, models, reports."""
