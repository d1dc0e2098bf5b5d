"""DataFrame transformations for each step from a request to a published report."""
