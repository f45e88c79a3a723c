"""DataFrame transformations for cleaning, profiling, validation and reporting."""
