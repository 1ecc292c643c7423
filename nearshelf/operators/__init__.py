"""DataFrame-to-DataFrame transformations.

The operators share these schemas:

ratings  ``user_id, item_id, rating``, one row per user and item
titles   ``item_id, title``, one row per item
lists    ``item_id, neighbors``, one row per item holding its ``(neighbor_id, similarity)`` entries
edges    ``item_id, neighbor_id, similarity``, the exploded neighbor lists
carts    ``cart_id, item_id``, one row per cart and item
"""
