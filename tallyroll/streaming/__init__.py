"""Sales files as a stream: each new file normalised, matched and posted exactly once."""
