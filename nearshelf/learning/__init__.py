"""Fitted models that complement the neighbour lists."""
