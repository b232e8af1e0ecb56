"""Models trained on the cleaned feeds: predictions, segments, recommendations and topics."""
