"""DataFrame operators: row positions and chunking, window and recursive indicators,
composite scores, metrics, analogs, time-ordered splits and trade selection."""
