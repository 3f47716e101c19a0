"""DataFrame transformations.

``joins``, ``ordered``, ``pace`` and ``components`` are the building blocks that handle data skew,
so a hot account, address or model does not end up in one task. The other modules hold the rules and
analyses that are built from them.
"""
