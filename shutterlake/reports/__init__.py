"""Reports over the post and image tables, implemented as DataFrame transformations.

A year always refers to the post's publication year in UTC, not the photo's capture year.
"""
