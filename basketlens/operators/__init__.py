"""DataFrame-to-DataFrame operators for baskets, households, products and segments."""
