"""DataFrame operators: cleaning rules, numbering, dimensions, fact, masking,
KPIs, data-quality and behaviour reports, sketches, change merging and models."""
