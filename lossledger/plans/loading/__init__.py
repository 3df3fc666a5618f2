"""Load snapshot files into the store's summary, proofs and loss item tables, or CSV folders."""
