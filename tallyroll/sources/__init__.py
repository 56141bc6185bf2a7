"""Feed schemas, readers and the per-distributor normalisers."""
