"""Word-level language identification with a linear-chain conditional random field (CRF)."""
