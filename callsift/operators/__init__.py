"""DataFrame-to-DataFrame steps: cleaning, parsing, filters, de-duplication and reports."""
