"""Models that impute missing cameras, years and tags in the store, and detect anomalous file sizes."""
