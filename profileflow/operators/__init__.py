"""DataFrame transforms of the producer and the consumer, the same for batch and streaming."""
