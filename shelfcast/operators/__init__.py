"""Reusable DataFrame transformations.

Operators treat null as the only missing value. `shelfcast.sources` converts NaN to null on read;
pass DataFrames from other sources through `shelfcast.sources.schemas.nan_to_null` first.
"""
