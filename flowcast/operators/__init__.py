"""Reusable DataFrame transformations, independent of storage paths. The jobs in ``flowcast.plans`` compose them."""
