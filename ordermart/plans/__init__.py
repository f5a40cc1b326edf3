"""Composed jobs: default rule chains and masking policy, cleaning all sources,
building the star schema, the KPI suite and the end-to-end warehouse job."""
