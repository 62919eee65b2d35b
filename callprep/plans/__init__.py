"""End-to-end plans: normalization, splitting, subsetting and reports."""
