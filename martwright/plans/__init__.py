"""DataFrame transformations for the data mart. These functions do not publish their results."""
