"""DataFrame-to-DataFrame steps of a billing month, from the manifest to the invoice."""
