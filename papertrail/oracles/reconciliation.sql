SELECT * EXCLUDE (from_form) FROM reconciled
