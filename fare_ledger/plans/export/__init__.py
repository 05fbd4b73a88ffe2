"""Message and feed generation, and delivery to the receiver."""
