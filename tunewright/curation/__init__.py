"""Catalog curation from editors' worksheets: lookups, artist images and wiki edits."""
