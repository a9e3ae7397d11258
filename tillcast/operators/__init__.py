"""DataFrame transformations.

Parameter names indicate the expected input. ``reports`` are raw sales reports, in which any store
or store-day may have arbitrarily many rows. ``history`` is cleaned data with one row per store and
date. A store's row count is then bounded by the number of calendar days, which makes per-store
windows and groups safe at any scale.
"""
