"""DataFrame operators of the snapshot load and its audits."""
