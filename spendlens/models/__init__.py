"""Models trained on the ledger: expense type imputation, forecasting, peer grouping and audit scoring."""
