"""The card fraud model: features, random forest, tuning and request scoring."""
