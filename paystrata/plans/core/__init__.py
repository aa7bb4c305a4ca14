"""The batch layer: entities, SQL views, the five tasks and their output files."""
