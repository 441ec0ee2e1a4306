"""Models that impute missing catalog values, with distributed training and inference."""
