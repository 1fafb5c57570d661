"""DataFrame transformations that support any number of days and languages."""
