"""DataFrame transformations. They take column roles as arguments and do not reference any table by name."""
