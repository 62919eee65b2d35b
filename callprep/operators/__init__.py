"""DataFrame operators: extraction, labelling, allocation, sampling, statistics."""
