"""DataFrame transforms of post records.

* ``clean``     parsing payloads and the cleaning steps, alone or chained
* ``validate``  strict validation against the 11-field contract
* ``encode``    the topic's ASCII JSON payload
* ``ordered``   numbering and prefix maxima in bounded blocks
* ``state``     latest record per key, merges by key, payload deduplication
* ``profile``   feature aggregates and data-quality profiles
* ``diff``      comparisons between table versions and between paths
"""
